"""Structured Streaming jobs.

Each job reads a folder as a file stream with a fixed schema, checkpoints its
progress and applies every micro-batch with ``foreachBatch``.  A micro-batch
may be replayed after a failure, so every batch writes its results under its
batch id and first looks for what an earlier attempt already committed:
a replayed batch is neither applied nor reported twice.
"""
