"""Ingestion of delivered files and feed messages: parsing, auditing and merging into tables."""
