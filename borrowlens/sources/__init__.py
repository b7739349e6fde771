"""Readers and writers: project tables, CSV files and intake lines, messages, the prediction table."""
