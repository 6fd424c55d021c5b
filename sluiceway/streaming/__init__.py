"""Structured Streaming jobs that process new files and newly staged rows incrementally.

Spark may replay a micro-batch after a restart, so all writes are idempotent. No job uses a
watermark, because readings can arrive days late and late data must not be dropped.
"""
