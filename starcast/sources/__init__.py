"""Readers for the review and product tables, the raw JSON feeds, and sinks."""
