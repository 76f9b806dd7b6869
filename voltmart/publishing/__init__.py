"""Publish the gold aggregates to external consumers as open-format tables and read-only views."""
