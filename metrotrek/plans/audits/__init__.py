"""Data quality audits for the manually maintained sheets."""
