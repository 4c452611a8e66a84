"""Removing passages that an earlier document already holds.

A window is ``size`` consecutive words.  A word goes when some window over it has
a word sequence that also starts in a document with a smaller id.  Windows are
looked for level by level, with runs of words that double in length:

1. In every window, the run of the level's length with the least hash is picked.
   Two equal windows pick the same run, so a repeated window always holds a picked
   run that more than one document has.
2. Only windows around such repeated runs go on to the next level, where runs are
   twice as long.  On the last level a run is the window itself.  The search ends
   there, or as soon as no run is repeated.

Most text that occurs once is dropped at the first level, which keeps about one run
in twenty words for windows of fifty.  Sequences are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import attach, keyed, materialize
from keyfold.llm.wordhash import Words, slices

PASSAGE_WORDS = 50
# The first level's runs have at least this many words.
FIRST_RUN = 12


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             size: int = PASSAGE_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept``.

    ``kept`` is the remaining words joined by one space.  Null, empty and blank
    texts have no words and keep an empty text.  A repeat inside one document
    stays.  Rows without an id count as one document before all others; rows that
    share an id count as one document.
    """
    rows = keyed(docs, doc_id, text)
    asked, before = rows.withColumn("_seeds", F.lit(None).cast("array<int>")), 0
    for length in _lengths(size):
        runs = materialize(asked.mapInArrow(_picked_runs(before, length, size), "_id long, _sum long, _run long, _at int"))
        repeated, some = _in_several(runs)
        if length == size or not some:
            break
        seeds = repeated.groupBy("_id", "_sum").agg(F.collect_set("_at").alias("_seeds"))
        asked, before = rows.join(seeds.hint("shuffle_hash"), ["_id", "_sum"]), length
    later = (repeated.filter("_id > _first")
             .groupBy("_id", "_sum").agg(F.collect_set("_at").alias("_starts")))
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return (attach(slim, later, "doc_id", "text")
            .mapInArrow(_without(size), "doc_id long, n_words long, n_removed long, kept string"))


def _lengths(size: int) -> list[int]:
    """The levels' run lengths: each twice the one before, up to ``size``."""
    lengths = [size]
    while lengths[0] >= 2 * FIRST_RUN:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _in_several(runs: DataFrame) -> tuple[DataFrame, bool]:
    """The rows whose run more than one document has, with its least document ``_first``; and if there are any.

    Under a thousand runs can have over a thousandth of the rows each.  These are sent
    to every executor, so that the rows of a very common passage stay where they are.
    """
    many = runs.count() // 1000
    counts = materialize(
        runs.groupBy("_run").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"), F.max("_id").alias("_last"))
        .filter((F.col("_first") < F.col("_last")) | (F.col("_n") > many)))
    common, shared = counts.filter(F.col("_n") > many), counts.filter("_first < _last").select("_run", "_first")
    rare = runs.join(F.broadcast(common.select("_run")), "_run", "left_anti").join(shared, "_run")
    often = runs.join(F.broadcast(common.filter("_first < _last").select("_run", "_first")), "_run")
    return rare.unionByName(often), not shared.isEmpty()


def _rows(part: pa.RecordBatch, words: Words, at: np.ndarray, runs: np.ndarray) -> pa.RecordBatch:
    text = np.searchsorted(words.first, at, "right") - 1
    ids = part.column("_id").to_numpy(zero_copy_only=False)[text]
    sums = part.column("_sum").to_numpy(zero_copy_only=False)[text]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(sums, pa.int64()), pa.array(runs.astype(np.int64)),
         pa.array((at - words.first[text]).astype(np.int32))], ["_id", "_sum", "_run", "_at"])


def _least_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """For each position, the least of ``span`` values from there on."""
    least, width = values, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:len(least) - step], least[step:])
        width += step
    return least


def _picked_runs(before: int, length: int, size: int):
    """Per window the run of ``length`` words with the least hash, each run once.

    Windows count that hold a seed, a repeated run of ``before`` words; on the first
    level, where ``before`` is 0, all do.
    """
    span = size - length + 1  # runs in one window

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                words = Words(part.column("_text"))
                n = len(words.hash)
                if n < size:
                    continue
                if before:
                    seeds, many = _places(part.column("_seeds"))
                    begin, end = (np.repeat(edge, many) for edge in (words.first[:-1], words.first[1:]))
                    lowest = np.maximum(begin + seeds + before - size, begin)
                    highest = np.minimum(begin + seeds, end - size)
                else:
                    lowest, highest = words.first[:-1], words.first[1:] - size
                    lowest, highest = lowest[highest >= lowest], highest[highest >= lowest]
                window = _covered(lowest, highest + 1, n)[:n - size + 1]
                runs = words.runs(np.arange(n - length + 1), length)
                least = np.where(window, _least_ahead(runs, span), np.uint64(0))
                # A run is picked if it is the least of some window that holds it.
                edge = np.zeros(span - 1, np.uint64)
                most = ~_least_ahead(~np.concatenate([edge, least, edge]), span)
                at = np.flatnonzero((most == runs) & (most > 0))
                yield _rows(part, words, at, runs[at])
    return pick


def _places(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a list column, and how many each row has."""
    n = np.asarray(column.value_lengths().fill_null(0))
    return np.asarray(column.flatten()).astype(np.int64), n


def _covered(begin: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in some half-open span."""
    edges = np.bincount(begin, minlength=n + 1)[:n + 1] - np.bincount(end, minlength=n + 1)[:n + 1]
    return np.cumsum(edges)[:n] > 0


def _without(size: int):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                starts, n = _places(part.column("__starts"))
                begin = np.repeat(words.first[:-1], n) + starts
                gone = _covered(begin, begin + size, len(words.hash))
                before = np.concatenate([[0], np.cumsum(gone)])
                removed = before[words.first[1:]] - before[words.first[:-1]]
                data, kept = words.data.tobytes(), []
                for i, lost in enumerate(removed):
                    if lost:
                        own = slice(words.first[i], words.first[i + 1])
                        stay = ~gone[own]
                        kept.append(b" ".join(
                            data[b:e] for b, e in zip(words.begin[own][stay].tolist(), words.end[own][stay].tolist(), strict=True)))
                    else:
                        kept.append(b" ".join(data[words.offsets[i]:words.offsets[i + 1]].split()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(words.counts().astype(np.int64)),
                     pa.array(removed.astype(np.int64)), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])
    return drop
