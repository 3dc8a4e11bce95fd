"""Readers and writers for tables, CSV exports, topics, databases and model bundles."""
