"""Shared column expressions for the registry's data formats and business rules."""
