"""Business thresholds, configured in CSV files rather than in code."""
