"""Structured Streaming scoring, sinks and scheduled runs."""
