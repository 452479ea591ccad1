"""Incremental ingestion with Structured Streaming: one file reader, one sink, and
replay-safe per-batch writers."""
