"""Readers and writers for data outside the warehouse: Parquet, databases, workbooks and CSV."""
