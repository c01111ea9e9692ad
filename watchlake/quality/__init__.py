"""Data quality audits for each layer."""
