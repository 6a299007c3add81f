"""Structured Streaming forms of the incremental merges.

The stored table is the state: each micro-batch is merged into the current
published version and a new version is published (``foreachBatch``).  The
merges are idempotent, so a micro-batch replayed after a restart changes
nothing, and the stream's checkpoint (in the store's folder) makes a restarted
query resume after the last committed micro-batch.
"""
