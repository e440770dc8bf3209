"""Streaming versions of the loads and reports, which update a persisted result per micro-batch.

Late-arriving rows are never dropped, and results are independent of arrival order and
micro-batch boundaries.
"""
