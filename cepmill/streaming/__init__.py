"""Structured Streaming jobs.

Each job takes a streaming DataFrame and a `Trigger`, and returns the started query. None uses a
watermark, because late data must never be dropped. All writes are idempotent, so replaying a
batch after a failure has no effect.
"""
