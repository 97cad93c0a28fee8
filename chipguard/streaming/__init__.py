"""Structured Streaming jobs: delivered-file ingest, per-batch fact upserts,
live KPIs, and incremental scoring that keeps facts, alerts and disconnect
episodes equal to a batch run over everything read so far."""
