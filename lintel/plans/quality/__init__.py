"""Data quality checks and audits for diagnosing missing or incorrect values in reports."""
