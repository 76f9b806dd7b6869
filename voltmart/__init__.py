"""Spark analytics pipeline for electric-vehicle registration exports, from ingestion to dashboards."""

__version__ = "0.1.0"
