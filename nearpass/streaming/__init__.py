"""Incremental jobs driven by delivered files: exactly-once ingest and tables
kept equal to their batch definitions as late files arrive."""
