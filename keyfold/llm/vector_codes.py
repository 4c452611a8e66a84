"""Short codes for vectors: each part of a vector becomes the index of its nearest entry.

A vector is scaled to integers and cut into equal parts.  Every part position has a
codebook, improved over some rounds of assigning parts and averaging them, all in
integers, so results do not depend on how the rows are dealt out.

Most parts keep their entry from round to round, and norm-of-sum bounds tell which,
without looking at the other entries.  A full scan leaves with each part the distance
to its second nearest entry and the round's number, its stamp.  Since all codebooks
are kept, later rounds know how far each entry has really moved since that stamp.  A
net move is never longer than the sum of the moves of all rounds between, and often
much shorter.  If the part is nearer to its entry than the old distance less the
largest net move, no other entry can have come first; only the other parts are scanned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.ids import Stages

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Scaled components of this size or more would overflow squared distances.
LIMIT = 2 ** 26
# Rounding of the bounds: relative, and in units of a scaled component.
SLACK = 1e-6

_STATE = "_vec array<int>, _codes binary, _bounds binary, _stamps binary, _error long, _sums array<long>"


@dataclass
class VectorCodes:
    """``rows`` with ``code`` (one byte a part) and ``error``, and the final ``codebooks``."""

    rows: DataFrame
    codebooks: np.ndarray  # part, entry, position

    def digest(self) -> str:
        """SHA-256 of all entries' components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                   keep: tuple[str, ...] = (), parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS, scale: int = SCALE) -> VectorCodes:
    """Codes of all usable rows; ``rows`` has ``vec_id``, the columns ``keep``, ``code`` and ``error``.

    Codebooks start from the vectors of the smallest ids (null last, ties by vector).
    Fewer usable rows than ``entries`` make smaller codebooks, none an empty result.
    Not usable: null vectors, vectors with a null, non-finite or very large component
    (``LIMIT``), and those whose length is not that of the smallest id's vector or
    not a multiple of ``parts``.  Repeated rows are coded each.
    """
    names = {f"_keep{i}": name for i, name in enumerate((vec_id, *keep))}
    rows = vectors.select(*[F.col(name).alias(alias) for alias, name in names.items()],
                          F.col(vector).cast("array<double>").alias("_vec"))
    kept = ", ".join(f"{alias} {rows.schema[alias].dataType.simpleString()}" for alias in names)
    stages = Stages(vectors.sparkSession)
    state = stages.write(rows.mapInArrow(_scaled(parts, scale), f"{kept}, {_STATE}"))
    first = [r["_vec"] for r in state.orderBy(F.col("_keep0").asc_nulls_last(), "_vec").select("_vec").limit(1).collect()]
    width = len(first[0]) if first else parts
    state = state.filter(F.size("_vec") == width)
    seeds = state.orderBy(F.col("_keep0").asc_nulls_last(), "_vec").select("_vec").limit(entries).collect()
    start = np.array([r["_vec"] for r in seeds], np.int64).reshape(len(seeds), parts, width // parts)
    history = [start.transpose(1, 0, 2)]
    for number in range(rounds + 1):
        state = stages.write(state.mapInArrow(_assign(np.stack(history)), f"{kept}, {_STATE}"))
        if number < rounds:
            history.append(_average(state, history[-1]))
        state = state.filter("_sums is null")
    return VectorCodes(
        state.select(*[F.col(alias).alias(name) for alias, name in names.items()],
                     F.col("_codes").alias("code"), F.col("_error").alias("error")),
        history[-1])


def _batch(kept: pa.RecordBatch, **state: pa.Array) -> pa.RecordBatch:
    kinds = {"_vec": pa.list_(pa.int32()), "_codes": pa.binary(), "_bounds": pa.binary(), "_stamps": pa.binary(),
             "_error": pa.int64(), "_sums": pa.list_(pa.int64())}
    return pa.RecordBatch.from_arrays(
        [*kept.columns, *[state[k] if k in state else pa.nulls(kept.num_rows, kind) for k, kind in kinds.items()]],
        [*kept.schema.names, *kinds])


def _kept(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.select([n for n in batch.schema.names if n.startswith("_keep")])


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def _bytes(matrix: np.ndarray) -> pa.Array:
    """Each row of ``matrix`` as one binary value."""
    width = matrix.shape[1] * matrix.itemsize
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(width)
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))])


def _scaled(parts: int, scale: int):
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("_vec")
            lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for width in np.unique(lengths[(lengths > 0) & (lengths % parts == 0)]):
                some = batch.filter(pa.array(lengths == width))
                flat = some.column("_vec").flatten().to_numpy(zero_copy_only=False)
                whole = np.floor(flat.reshape(-1, width) * scale)
                usable = (np.abs(whole) < LIMIT).all(axis=1)  # false for null and non-finite ones
                yield _batch(_kept(some).filter(pa.array(usable)), _vec=_lists(whole[usable].astype(np.int32)))
    return scaled


def _assign(history: np.ndarray):
    """Assign all parts to the last codebooks of ``history`` (round, part, entry, position).

    Rows keep their order; one more row ends each task, with the sums and counts of
    its parts by entry in ``_sums``.
    """
    now = len(history) - 1
    books = history[now]
    parts, entries, _ = books.shape
    moved = np.sqrt(((history - books) ** 2).sum(axis=3).astype(np.float64))
    # The largest net move since each round among all entries but one.
    others = np.stack([np.delete(moved, e, axis=2).max(axis=2, initial=0) for e in range(entries)], axis=2) if entries else moved
    part = np.arange(parts)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, books.shape[2] + 1), np.int64)
        kept = None
        for batch in batches:
            if not batch.num_rows:
                continue
            kept = _kept(batch)
            x = batch.column("_vec").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, -1)
            if now:
                codes, stamps = (_matrix(batch.column(c), np.uint8, parts) for c in ("_codes", "_stamps"))
                bounds = _matrix(batch.column("_bounds"), np.float64, parts)
                near = ((x - books[part, codes]) ** 2).sum(axis=2)
                stale = np.sqrt(near) * (1 + SLACK) + SLACK >= bounds - others[stamps, part, codes]
            else:
                codes, stamps, near = (np.zeros(x.shape[:2], t) for t in (np.uint8, np.uint8, np.int64))
                bounds, stale = np.zeros(x.shape[:2]), np.ones(x.shape[:2], bool)
            for p in part:
                rows = np.flatnonzero(stale[:, p])
                far = ((x[rows, p, None] - books[p]) ** 2).sum(axis=2)
                best = far.argmin(axis=1)
                codes[rows, p], stamps[rows, p], near[rows, p] = best, now, far[np.arange(len(rows)), best]
                far[np.arange(len(rows)), best] = np.iinfo(np.int64).max
                bounds[rows, p] = np.sqrt(far.min(axis=1)) * (1 - SLACK) - SLACK
                own = np.eye(entries, dtype=np.int64)[codes[:, p]]
                sums[p, :, :-1] += own.T @ x[:, p]
                sums[p, :, -1] += own.sum(axis=0)
            yield _batch(kept, _vec=batch.column("_vec"), _codes=_bytes(codes), _bounds=_bytes(bounds),
                         _stamps=_bytes(stamps), _error=pa.array(near.sum(axis=1)))
        if kept is not None:
            empty = pa.RecordBatch.from_arrays([pa.nulls(1, f.type) for f in kept.schema], kept.schema.names)
            yield _batch(empty, _sums=_lists(sums.reshape(1, -1)))
    return assign


def _matrix(column: pa.Array, kind, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width).copy()


def _average(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's next value: the floor of its parts' mean; unused entries stay."""
    parts, entries, width = books.shape
    total = np.zeros((parts, entries, width + 1), np.int64).ravel()
    for at, value in (state.filter("_sums is not null").select(F.posexplode("_sums").alias("at", "value"))
                      .groupBy("at").agg(F.sum("value").alias("value")).collect()):
        total[at] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[..., -1:]
    return np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)
