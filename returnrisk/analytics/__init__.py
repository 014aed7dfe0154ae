"""Reports on scores, customers, returns and data quality, written as DataFrame transformations."""
