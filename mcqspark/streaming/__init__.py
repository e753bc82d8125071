"""Structured Streaming jobs: generated-question ingest, running answer counts, reply upserts."""
