"""Data quality: source validation, cross-source reconciliation and rows dropped by the model."""
