"""Structured Streaming jobs over arriving reviews: ingest, merge, enrich and aggregate."""
