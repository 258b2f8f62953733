"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame and returns the running query. Late data is always accepted, so
no job uses a watermark. Unbounded state is kept in stored tables, where it can be joined in parallel and pruned.
All writes are idempotent, so a micro-batch can safely be replayed after a crash.
"""
