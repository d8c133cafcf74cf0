"""Ingest batches of raw lines into typed tables and merge them into existing tables."""
