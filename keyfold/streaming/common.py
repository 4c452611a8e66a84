"""Batch bookkeeping shared by the streaming jobs."""

from __future__ import annotations

from keyfold.operators.ids import estimated_bytes
from keyfold.sources.tables import Version, VersionedTable

BATCH, STREAM = "batch_id", "stream"

# A file stream ignores files older than this; late files must never be ignored.
ANY_AGE = "36500d"

# What one micro-batch takes at least of the files that wait, if no number of files is given.
BATCH_BYTES = 2 * 1024 ** 3


def batch_limit(store: VersionedTable, files_per_batch: int | None = None) -> tuple[str, int]:
    """The file stream's option that cuts micro-batches which each rewrite ``store``'s table.

    Up to ``files_per_batch`` files, or else as many bytes as the table has, if that is
    over ``BATCH_BYTES``: what is rewritten then grows with the input, however large the
    table and however small the files.
    """
    if files_per_batch:
        return "maxFilesPerTrigger", files_per_batch
    return "maxBytesPerTrigger", max(BATCH_BYTES, estimated_bytes(store.read()))


def committed(store: VersionedTable, stream: str, batch_id: int) -> Version | None:
    """The version that micro-batch ``batch_id`` of ``stream`` wrote, if it did.

    Every stream counts its batches from 0, so the stream's name belongs to the
    number, and several streams can write to one store in turn.
    """
    for version in store.newest_first():
        if version.summary.get(STREAM) == stream and version.summary[BATCH] <= batch_id:
            return version if version.summary[BATCH] == batch_id else None
    return None


def base_version(store: VersionedTable, stream: str, batch_id: int) -> Version | None:
    """The version that the micro-batch builds on: the latest, or the one before its own."""
    own = committed(store, stream, batch_id)
    return next((v for v in store.newest_first() if own is None or v.version < own.version), None)


def run_stream(writer, checkpoint: str, available_now: bool = True):
    """Start a ``foreachBatch`` writer and wait until the input is consumed."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    query = w.start()
    if available_now:
        query.awaitTermination()
    return query
