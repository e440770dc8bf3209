"""Delivery reports: KPIs, trends, rankings and listings.

Each report takes the full or filtered order view. Reports that only sum order counts also accept
pre-aggregated input (see `counts`), which lets callers aggregate before joining.
"""
