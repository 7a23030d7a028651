"""Batch jobs that read tables from the given locations and publish their results.

``output`` is always a directory. A job overwrites only its own tables inside it, so reruns and restarts
are idempotent, and several jobs can share one directory.
"""
