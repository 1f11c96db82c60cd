"""Structured Streaming versions of the loads and reports.

Results are independent of micro-batch boundaries, arrival order and restarts. Spark replays an
uncommitted batch with the same rows and batch ID, and every write is tagged with that ID, so replays
are idempotent: missing writes are completed and committed writes are skipped.
"""
