"""Aggregate orders, returns and products into one row of behavioural features per customer."""
