"""Table schemas and CSV and Parquet readers and writers."""
