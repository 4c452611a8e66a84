"""The best documents for each of many queries, with work shared between queries.

All queries run together over all documents.  A document's score for a query is the
sum of what the query's terms add, so queries with common terms have common partial
sums.  These are mined once: terms that the same queries use form one set, and sets
that often stand side by side in queries are joined into larger sets, again and again.
The result is a graph in which a set is the sum of two smaller ones and each query is
the sum of a few sets.  Tasks fill the accumulators of the smallest sets for a block of
documents, then add them up along the graph.

Each task keeps its best documents by query.  To keep these few when there are many
tasks, the queries first run over one document in ``FLOOR``: a document below the k-th
best score found there cannot be among the k best of all.

Terms are runs of letters and digits, ASCII or not; only A-Z are lower-cased.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.llm.text import keyed, materialize, real_id
from keyfold.llm.wordhash import Words, slices, text_bytes

TOP = 20
# Queries are taken in blocks of about this many terms, which bounds what a task holds.
BLOCK_TERMS = 20_000
FLOOR = 64
# Documents whose accumulators are filled together.
DOCUMENTS = 512

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)]


def terms(column: pa.Array) -> Words:
    """The terms of each text, hashed; null has none."""
    data, offsets = text_bytes(column)
    return Words(pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(_FOLD[data])))


def rank_documents(docs: DataFrame, queries: DataFrame, query_id: str = "item_id", query: str = "text",
                   doc_id: str = "doc_id", text: str = "text", top: int = TOP,
                   block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each query's best documents.

    Only scores above 0 count; equal ones go by ascending id, a missing id first.
    Repeated rows of ``docs`` are documents of their own.  Equal rows of ``queries`` are
    one query; rows with the same id but other texts are ranked each.  Queries without
    a term (null, empty, signs only) and empty tables give no rows.
    """
    spark = docs.sparkSession
    asked = materialize(
        queries.select(F.col(query_id).alias("_query"), F.col(query).alias("_text")).distinct()
        .withColumn("_block", F.xxhash64("_query", "_text"))
        .mapInArrow(_query_terms, f"_query {queries.schema[query_id].dataType.simpleString()}, _block long, "
                                  "_terms array<long>, _times array<int>"))
    size = asked.agg(F.sum(F.size("_terms"))).first()[0] or 0
    blocks = math.ceil(size / block_terms)
    kind = queries.schema[query_id].dataType.simpleString()
    found = [spark.createDataFrame([], f"{query_id} {kind}, rank int, {doc_id} long, score long")]
    for block in range(blocks):
        # At most about ``block_terms`` terms, or one query.
        rows = asked.filter(F.pmod("_block", F.lit(blocks)) == block).orderBy("_block").collect()
        if rows:
            best = _rank_block(keyed(docs, doc_id, text).select("_id", "_text"),
                               [dict(zip(r["_terms"], r["_times"])) for r in rows], top)
            names = spark.createDataFrame([(i, r["_query"]) for i, r in enumerate(rows)], f"_item int, _query {kind}")
            found.append(best.join(F.broadcast(names), "_item").select(
                F.col("_query").alias(query_id), "rank", real_id().alias(doc_id), "score"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "_text"):
            words = terms(part.column("_text"))
            sets = [np.unique(words.hash[i:j], return_counts=True) for i, j in zip(words.first[:-1], words.first[1:], strict=True)]
            full = pa.array([len(s[0]) > 0 for s in sets], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [part.column("_query"), part.column("_block"),
                 pa.array([s[0].astype(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([s[1].astype(np.int32) for s in sets], pa.list_(pa.int32()))],
                ["_query", "_block", "_terms", "_times"]).filter(full)


def _rank_block(docs: DataFrame, queries: list[dict[int, int]], top: int) -> DataFrame:
    vocabulary = np.array(sorted({t for q in queries for t in q}), np.int64)
    counted = materialize(docs.mapInArrow(_count_terms(vocabulary), "_id long, _n long, _terms array<int>, _times array<int>"))
    size = counted.agg(F.count(F.when(F.col("_n") > 0, 1)), F.sum("_n")).first()
    held = dict(counted.select(F.explode("_terms").alias("term")).groupBy("term").count().collect())
    n, total = size[0], size[1] or 0
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    place = {int(t): i for i, t in enumerate(vocabulary)}
    plan = share_sums([{place[t]: times for t, times in q.items()} for q in queries], len(vocabulary))

    def best(some: DataFrame, floors: np.ndarray) -> DataFrame:
        return some.filter(F.size("_terms") > 0).mapInArrow(
            _best_documents(plan, weights, n, total, floors, top), "_item int, _id long, score long")

    low = best(counted.filter(F.pmod(F.xxhash64("_id"), F.lit(FLOOR)) == 0), np.ones(len(queries), np.int64))
    in_order = Window.partitionBy("_item").orderBy(F.desc("score"), "_id")
    floors = np.ones(len(queries), np.int64)
    for item, score in (low.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") == top)
                        .select("_item", "score").collect()):
        floors[item] = score
    return (best(counted, floors).withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= top)
            .select("_item", "rank", "_id", "score"))


def _count_terms(vocabulary: np.ndarray):
    """Each document's number of terms, and how often it holds those of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                words = terms(part.column("_text"))
                n = words.counts()
                hashes = words.hash.astype(np.int64)
                at = np.searchsorted(vocabulary, hashes)
                at[at == len(vocabulary)] = 0
                known = vocabulary[at] == hashes
                pair = np.repeat(np.arange(len(n)), n)[known] * len(vocabulary) + at[known]
                pair, times = np.unique(pair, return_counts=True)
                first = pa.array(np.searchsorted(pair, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(n.astype(np.int64)),
                     pa.ListArray.from_arrays(first, pa.array((pair % len(vocabulary)).astype(np.int32))),
                     pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32)))],
                    ["_id", "_n", "_terms", "_times"])
    return count


@dataclass
class SharedSums:
    """How to add up the scores of many queries.

    ``sets`` has the accumulator and the factor of each (term, accumulator) pair, by
    ``term``.  Accumulator ``leaves + i`` is the sum of the two in ``joins[i]``.  Query
    ``i`` is the sum of the accumulators ``queries[i]``.
    """

    term: np.ndarray
    leaf: np.ndarray
    factor: np.ndarray
    leaves: int
    joins: list[tuple[int, int]]
    queries: list[list[int]]


def share_sums(queries: list[dict[int, int]], vocabulary: int) -> SharedSums:
    """Plan the sums of ``queries``, given as times by term.

    Terms used by the same queries equally often share an accumulator.  Each query lists
    its accumulators, those of most queries first, so that common ones are neighbours.
    Neighbours found in two or more queries are joined until there are none; a pass
    takes time in proportion to the lists.
    """
    users = defaultdict(list)
    for i, q in enumerate(queries):
        for term, times in q.items():
            users[term].append((i, times))
    # A term that a query repeats weighs in more than once: by a factor where all its queries agree.
    leaves: dict[tuple, int] = {}
    pairs, lists = [], [[] for _ in queries]
    for term, using in sorted(users.items()):
        by_times = defaultdict(list)
        for i, times in using:
            by_times[times].append(i)
        for times, members in by_times.items():
            leaf = leaves.setdefault(tuple(members), len(leaves))
            pairs.append((term, leaf, times))
    for members, leaf in sorted(leaves.items(), key=lambda x: (-len(x[0]), x)):
        for i in members:
            lists[i].append(leaf)
    joins: list[tuple[int, int]] = []
    while True:
        seen = Counter(pair for q in lists for pair in set(zip(q, q[1:])))
        common = {pair for pair, n in seen.items() if n > 1}
        if not common:
            break
        names: dict[tuple[int, int], int] = {}
        for i, q in enumerate(lists):
            out, at = [], 0
            while at < len(q):
                # Of two overlapping pairs, the more common one is joined.
                pair, after = tuple(q[at:at + 2]), tuple(q[at + 1:at + 3])
                if pair in common and not (after in common and seen[after] > seen[pair]):
                    if pair not in names:
                        names[pair] = len(leaves) + len(joins)
                        joins.append(pair)
                    out.append(names[pair])
                    at += 2
                else:
                    out.append(q[at])
                    at += 1
            lists[i] = out
    term, leaf, factor = (np.array(c, np.int64) for c in zip(*pairs, strict=True))
    return SharedSums(term, leaf, factor, len(leaves), joins, lists)


def _best_documents(plan: SharedSums, weights: np.ndarray, n: int, total: int, floors: np.ndarray, top: int):
    """Per task, the ``top`` documents of each query with a score of ``floors`` or more."""
    first = np.searchsorted(plan.term, np.arange(len(weights) + 1))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = floors.copy()
        kept = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(floors)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(at, DOCUMENTS)
                ids = part.column("_id").to_numpy()
                sums = _add_up(plan, first, _added(part, weights, n, total), part)
                for i, parts in enumerate(plan.queries):
                    score = sums[parts[0]] if len(parts) == 1 else sums[parts].sum(axis=0)
                    good = np.flatnonzero(score >= least[i])
                    if len(good):
                        scores, names = np.concatenate([kept[i][0], score[good]]), np.concatenate([kept[i][1], ids[good]])
                        order = np.lexsort((names, -scores))[:top]
                        kept[i] = scores[order], names[order]
                        if len(order) == top:
                            least[i] = scores[order[-1]]
        item = np.repeat(np.arange(len(kept), dtype=np.int32), [len(k[0]) for k in kept])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(np.concatenate([k[1] for k in kept])), pa.array(np.concatenate([k[0] for k in kept]))],
            ["_item", "_id", "score"])
    return best


def _added(part: pa.RecordBatch, weights: np.ndarray, n: int, total: int) -> np.ndarray:
    """What each term of each document adds to a query that has it once."""
    length = 100 - 25 + (25 * part.column("_n").to_numpy() * n) // max(total, 1)
    length = np.repeat(length, part.column("_terms").value_lengths().to_numpy())
    times = part.column("_times").flatten().to_numpy().astype(np.int64)
    term = part.column("_terms").flatten().to_numpy()
    return weights[term] * ((1_000_000_000 * times) // (1000 * times + 12 * length))


def _add_up(plan: SharedSums, first: np.ndarray, added: np.ndarray, part: pa.RecordBatch) -> np.ndarray:
    """All accumulators, one row each, over the documents of ``part``."""
    count = part.num_rows
    term = part.column("_terms").flatten().to_numpy()
    row = np.repeat(np.arange(count), part.column("_terms").value_lengths().to_numpy())
    uses = first[term + 1] - first[term]
    pair = np.repeat(first[term], uses) + np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses)
    cell = plan.leaf[pair] * count + np.repeat(row, uses)
    sums = np.zeros((plan.leaves + len(plan.joins), count), np.int64)
    np.add.at(sums.reshape(-1), cell, np.repeat(added, uses) * plan.factor[pair])
    for i, (a, b) in enumerate(plan.joins):
        np.add(sums[a], sums[b], out=sums[plan.leaves + i])
    return sums
