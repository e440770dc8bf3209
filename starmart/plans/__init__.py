"""Scheduled batch jobs: extract, transform, end-to-end ETL and dashboard refresh."""
