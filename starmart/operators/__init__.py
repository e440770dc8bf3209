"""Generic DataFrame operators for schema alignment, deduplication, row numbering and joins."""
