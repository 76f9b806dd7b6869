"""Structured Streaming jobs that keep the lake's tables up to date.

Late data is always processed, so none of them uses a watermark. Spark may replay a micro-batch
after a restart; every write is either idempotent or skipped based on a progress marker.
"""
