"""Streaming loads that ingest source files as they are delivered or landed.

Logs can arrive weeks late and must never be dropped, so there are no watermarks. Keyed state, such
as a hunter's totals or an order's deduplicated row, lives in Spark's state store. Each micro-batch
only appends its changes under its batch ID, which makes replays idempotent. The affected
partitions are rewritten every few batches and when the stream ends.
"""
