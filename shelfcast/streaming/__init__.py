"""Structured Streaming versions of the incremental loads (file streams with foreachBatch upserts)."""
