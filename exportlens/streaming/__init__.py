"""Structured Streaming versions of file ingest and running report totals."""
