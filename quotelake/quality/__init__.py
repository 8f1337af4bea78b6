"""Data quality metrics: source data findings and validation checks for each layer."""
