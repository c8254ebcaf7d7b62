"""Ingestion of raw events into the wide event table: parsing, deduplication and flattening."""
