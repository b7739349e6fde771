"""DataFrame-to-DataFrame steps: statistics, fences, repairs, reports and the credit model."""
