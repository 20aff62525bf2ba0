"""Structured Streaming jobs that ingest captures, manifest rows and snapshots from a landing area.

Corrections can arrive months late, so no watermark could safely evict anything from a state store.
The jobs keep their state in stored tables instead, and each micro-batch reads only the affected month
partitions. Every job processes batches idempotently, which makes its output exactly-once.
"""
