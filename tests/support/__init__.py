"""Helpers and handwritten test data shared across test modules."""
