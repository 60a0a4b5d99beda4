"""Ingestion of exports into typed tables, and incremental updates to those tables."""
