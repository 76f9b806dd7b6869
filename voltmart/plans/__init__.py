"""Scheduled jobs: the daily pipeline from landing folder ingestion to notification."""
