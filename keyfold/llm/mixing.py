"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are laid end to end in shuffled order, a line of words that
is cut into equal blocks.  The mix is a row of slots.  Slot ``i`` has the van der
Corput point of ``i`` (its bits reversed), and the source whose share of the
cumulated targets covers the point fills the slot with its next block.  Every
stretch of the mix therefore holds the sources near their shares.  A source whose
target exceeds its size starts over at the head of its line.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from keyfold.llm.text import keyed, materialize, real_id, row_key
from keyfold.llm.wordhash import slices, word_counts
from keyfold.operators.ids import number_rows

WEIGHTS = (5, 2, 1)
TOTAL = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 4096
# A mix names its sources one by one; more distinct ones than this are an error.
MOST_SOURCES = 100_000


def targets(sizes: list[int], weights: list[float], total: float, passes: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``passes`` times a size is reshared."""
    share, open_sources, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_sources:
        level = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if weights[i] * level >= passes * sizes[i]}
        if not full:
            for i in open_sources:
                share[i] = weights[i] * level
            break
        for i in full:
            share[i] = float(passes * sizes[i])
            left -= share[i]
        open_sources -= full
    return share


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, passes: int = MOST_PASSES,
             block: int = BLOCK_WORDS) -> DataFrame:
    """Per row ``_id``, ``_sum``, ``_source``, ``copy``: ``size``, ``source_size``, ``target``, ``taken``, ``parts``.

    ``weights`` repeat over the sources in code point order, null last.  The mix has
    ``total`` times the words of ``docs`` and takes none more than ``passes`` times.
    ``parts`` lists slot, first word and end of each piece taken.  Texts without
    words are never taken.  Exactly repeated rows are told apart by ``copy``, from 0, and
    stand side by side on the source's line.
    """
    measured = materialize(
        keyed(docs, doc_id, text, F.col(source).cast("string").alias("_source"))
        .mapInArrow(_sizes, "_id long, _sum long, _source string, _size long")
        .groupBy("_id", "_sum", "_source", "_size").agg(F.count("*").alias("copies"))
        .withColumn("_words", F.col("_size") * F.col("copies")))
    per_source = measured.groupBy("_source").agg(F.sum("_words").alias("n"), F.count("*").alias("docs"))
    rows = per_source.limit(MOST_SOURCES + 1).collect()
    if len(rows) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them before mixing")
    rows.sort(key=lambda r: (r["_source"] is None, r["_source"] or ""))
    sizes = [r["n"] for r in rows]
    share = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], total * sum(sizes), passes)
    sources, bits = _slots([r["_source"] for r in rows], sizes, share, block)
    spark = docs.sparkSession
    table = F.broadcast(spark.createDataFrame(  # at most MOST_SOURCES rows
        sources, "_name string, source_size long, target double, _first long, _blocks long"))

    line = _lines(measured, max(1, 4 * math.isqrt(sum(r["docs"] for r in rows))))
    line = line.join(table, F.col("_source").eqNullSafe(F.col("_name")))
    # Block k of a source covers words floor(k * target / blocks) onwards.
    per_block = F.col("target") / F.col("_blocks")
    spans = (line.filter("_words > 0").withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
             .withColumn("_from", F.col("_at") + F.col("_pass") * F.col("source_size"))
             .withColumn("_to", F.least(F.col("_from") + F.col("_words"), F.floor("target"))).filter("_from < _to")
             .withColumn("_block", F.explode(F.sequence(
                 F.greatest(F.floor(F.col("_from") / per_block) - 1, F.lit(0)),
                 F.least(F.floor(F.col("_to") / per_block) + 1, F.col("_blocks") - 1))))
             .withColumn("_begin", F.greatest("_from", F.floor(F.col("_block") * per_block)))
             .withColumn("_end", F.least("_to", F.when(F.col("_block") == F.col("_blocks") - 1, F.floor("target"))
                                         .otherwise(F.floor((F.col("_block") + 1) * per_block))))
             .filter("_begin < _end")
             # From places among all copies of a row to places in one text.
             .withColumns({"_begin": F.col("_begin") - F.col("_from"), "_end": F.col("_end") - F.col("_from")})
             .withColumn("copy", F.explode(F.sequence(F.expr("_begin div _size"), F.expr("(_end - 1) div _size"))))
             .withColumns({"_begin": F.greatest(F.col("_begin") - F.col("copy") * F.col("_size"), F.lit(0)),
                           "_end": F.least(F.col("_end") - F.col("copy") * F.col("_size"), F.col("_size"))}))
    slots = _schedule(spark, table, bits)
    pieces = (spans.join(slots, ["_first", "_block"])
              .groupBy("_id", "_sum", "_source", "copy").agg(
                  F.sum(F.col("_end") - F.col("_begin")).alias("taken"),
                  F.sort_array(F.collect_list(F.struct(
                      F.col("_slot").alias("slot"), F.col("_begin").alias("start"), F.col("_end").alias("end")))).alias("parts")))
    sized = (measured.join(table, F.col("_source").eqNullSafe(F.col("_name")))
             .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))))
    return sized.join(pieces, _same(sized, pieces), "left").select(
        *[sized[c] for c in KEYS], F.col("_size").alias("size"), "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "parts")


KEYS = ("_id", "_sum", "_source", "copy")


def _same(a: DataFrame, b: DataFrame) -> list:
    return [a[c].eqNullSafe(b[c]) if c == "_source" else a[c] == b[c] for c in KEYS]


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "_text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("_id"), part.column("_sum"), part.column("_source"), pa.array(word_counts(part.column("_text")))],
                ["_id", "_sum", "_source", "_size"])


def _slots(names: list, sizes: list[int], share: list[float], block: int) -> tuple[list[tuple], int]:
    """Each source's range of points out of ``2 ** bits``; every source has one at least."""
    whole = sum(share)
    bits = max(1, math.ceil(math.log2(max(whole / block, 2 * len(names), 2))))
    spare, edge, upto, out = 2 ** bits - len(names), 0, 0.0, []
    for i, name in enumerate(names):
        upto += share[i]
        after = i + 1 + (int(spare * min(upto / whole, 1.0)) if whole else 0)
        out.append((name, sizes[i], share[i], edge, after - edge))
        edge = after
    return out, bits


def _lines(measured: DataFrame, buckets: int) -> DataFrame:
    """Add ``_at``: the words before each document on its source's shuffled line.

    Every source is cut into buckets of the shuffled order, so that a source with
    most of the rows is summed by many tasks.
    """
    order = F.xxhash64(F.lit("mix"), "_id", "_sum")
    placed = measured.withColumn("_order", order).withColumn("_bucket", F.pmod(F.shiftright("_order", 20), F.lit(buckets)))
    totals = placed.groupBy("_source", "_bucket").agg(F.sum("_words").alias("_n"))
    before = W.partitionBy("_source").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.select(F.col("_source").alias("_s"), F.col("_bucket").alias("_b"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = W.partitionBy("_source", "_bucket").orderBy("_order", "_id", "_sum").rowsBetween(W.unboundedPreceding, -1)
    return (placed.withColumn("_inner", F.coalesce(F.sum("_words").over(inside), F.lit(0)))
            .join(offsets, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_bucket") == F.col("_b")))
            .withColumn("_at", F.col("_inner") + F.col("_offset")).drop("_s", "_b", "_inner", "_offset", "_order", "_bucket"))


def _schedule(spark, table: DataFrame, bits: int) -> DataFrame:
    """``_first`` (names the source), ``_block`` and ``_slot`` of the whole mix.

    The points of one source, sorted by their reversed bits, are its slots in the
    order of the mix; the n-th of them takes the source's n-th block.
    """
    reverse = F.reverse(F.lpad(F.bin("id"), bits, "0"))
    points = spark.range(2 ** bits).select("id", F.conv(reverse, 2, 10).cast("long").alias("_slot"))
    edges = table.select("_first", "_blocks")
    # Points are cut into stretches so that each looks at the few sources in it.
    stretch = max(1, 2 ** bits // 4096)
    near = edges.select("_first", "_blocks", F.explode(F.sequence(
        F.floor(F.col("_first") / stretch), F.floor((F.col("_first") + F.col("_blocks") - 1) / stretch))).alias("_stretch"))
    owned = (points.withColumn("_stretch", F.floor(F.col("id") / stretch)).join(F.broadcast(near), "_stretch")
             .filter((F.col("id") >= F.col("_first")) & (F.col("id") < F.col("_first") + F.col("_blocks"))))
    # Ranks within a source: sums over parts of the mix, then places inside a part.
    part = F.floor(F.col("_slot") / max(1, math.isqrt(2 ** bits) // 4))
    owned = owned.select("_first", "_slot", part.alias("_part"))
    before = W.partitionBy("_first").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = owned.groupBy("_first", "_part").agg(F.count("*").alias("_n")).select(
        "_first", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = W.partitionBy("_first", "_part").orderBy("_slot")
    return (owned.withColumn("_inner", F.row_number().over(inside) - 1).join(offsets, ["_first", "_part"])
            .select("_first", (F.col("_inner") + F.col("_offset")).alias("_block"), "_slot"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **how) -> DataFrame:
    """``docs`` with ``taken`` and ``parts`` of :func:`plan_mix`, without untaken rows.

    Exactly repeated rows share the words taken from them as :func:`plan_mix` deals them
    out.  Input columns named ``taken`` or ``parts`` are replaced.
    """
    plan = materialize(plan_mix(docs, doc_id, text, source, **how).select(*KEYS, "taken", "parts"))
    key_id, key_sum = row_key(doc_id, text)
    rows = docs.drop("taken", "parts").select(
        "*", key_id.alias("__id"), key_sum.alias("__sum"), F.col(source).cast("string").alias("__source"))
    repeated = plan.filter("copy = 1")
    if repeated.isEmpty():
        rows = rows.withColumn("__copy", F.lit(0).cast("long"))
    else:
        rows = _number_copies(rows, repeated)
    taken = plan.filter("taken > 0").withColumnsRenamed({"taken": "__taken", "parts": "__parts"})
    same = ((rows["__id"] == taken["_id"]) & (rows["__sum"] == taken["_sum"])
            & rows["__source"].eqNullSafe(taken["_source"]) & (rows["__copy"] == taken["copy"]))
    joined = rows.join(taken.hint("shuffle_hash"), same)
    return joined.select(*[rows[c] for c in rows.columns if not c.startswith("__")],
                         taken["__taken"].alias("taken"), taken["__parts"].alias("parts"))


def _number_copies(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """``rows`` with ``__copy``: exactly repeated ones are numbered from 0, all others are 0.

    The repeated ones are sorted over the whole cluster, so that no task holds all copies.
    """
    keys = ["__id", "__sum", "__source"]
    again = repeated.select(*[F.col(k[1:]).alias(k) for k in keys])
    same = (rows["__id"] == again["__id"]) & (rows["__sum"] == again["__sum"]) & rows["__source"].eqNullSafe(again["__source"])
    ranked = number_rows(rows.join(again, same, "left_semi").withColumn("__row", F.monotonically_increasing_id()),
                         [*keys, "__row"], out="__rank")
    first = ranked.groupBy(*[F.col(k).alias(k + "1") for k in keys]).agg(F.min("__rank").alias("__first"))
    numbered = ranked.join(first, (F.col("__id") == F.col("__id1")) & (F.col("__sum") == F.col("__sum1"))
                           & F.col("__source").eqNullSafe(F.col("__source1")))
    return (rows.join(again, same, "left_anti").withColumn("__copy", F.lit(0).cast("long"))
            .unionByName(numbered.withColumn("__copy", F.col("__rank") - F.col("__first")).select(*rows.columns, "__copy")))


def mix_summary(docs: DataFrame, **how) -> DataFrame:
    """One row per row of ``docs`` with its own share of :func:`plan_mix`."""
    return plan_mix(docs, **how).select(real_id().alias("doc_id"), "size", "source_size", "target", "taken")
