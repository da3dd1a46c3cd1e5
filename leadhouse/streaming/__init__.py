"""Structured Streaming jobs that incrementally update tables as source rows arrive.

Source rows can arrive months late and must not be dropped, so watermarks cannot be used to evict state.
History is kept in partitioned Parquet tables instead, and each micro-batch reads and rewrites only the
affected partitions. Micro-batches are idempotent, so a restarted stream can safely replay them.
"""
