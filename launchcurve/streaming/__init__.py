"""Structured Streaming jobs that incrementally update tables from landing directories.

No stream uses a watermark: backfills arrive years late and must still be included, so results never depend
on arrival order or micro-batch boundaries. Each stream stores its checkpoint alongside its table and
commits every batch exactly once, so it can be stopped and restarted at any time.
"""
