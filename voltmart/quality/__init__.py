"""Data quality metrics, cross-layer reconciliation, alerts and notifications."""
