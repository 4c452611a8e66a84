"""Shards of near-equal size in which equal texts stay together.

Groups of equal texts are dealt out by longest-processing-time scheduling: from the
largest down, each goes to the shard that is least loaded, which a heap gives.  There
may be as many groups as documents, so only the heavy ones are scheduled one by one;
fewer than ``shards * FINE`` can be heavy.  The others are bundled by hash.  Each
level of bundles is half as large as the one before, so the smallest come last and
even out what the larger ones left.  The heap thus handles a bounded number of pieces
however large the input is, and every row finds its shard by two small broadcasts.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import materialize, replace_columns
from keyfold.operators.ids import number_rows

SHARDS = 40
# What a row takes besides its text.
ROW_BYTES = 16
# A group is heavy from one in ``FINE`` of a shard's fair share.
FINE = 1024
LEVELS = 14
BUNDLES = 4


def row_size(text: Column) -> Column:
    """UTF-8 bytes of a text, null as none, plus ``ROW_BYTES``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def text_checksum(text: Column) -> Column:
    """CRC-32 of a text's UTF-8 bytes; null counts as empty."""
    return F.crc32(_filled(text).cast("binary"))


def _filled(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def assign_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """``docs`` with the column ``shard``, from 0 to ``shards`` - 1.

    Rows with equal texts share a shard; null and empty texts count as equal.  A column
    ``shard`` of ``docs`` is replaced.  Loads differ by little more than the smallest
    pieces, unless single groups outweigh a fair share.  No rows give no rows.
    """
    group = F.xxhash64(_filled(F.col(text)))
    groups = materialize(docs.select(group.alias("group"), row_size(F.col(text)).alias("size"))
                         .groupBy("group").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    is_heavy = F.col("size") * (shards * FINE) > F.lit(total)
    heavy = groups.filter(is_heavy).collect()
    bundles = (groups.filter(~is_heavy).groupBy(_bundle(F.col("group"), shards).alias("bundle"))
               .agg(F.sum("size").alias("size")).collect())
    placed = schedule([(r["size"], "group", r["group"]) for r in heavy]
                      + [(r["size"], "bundle", r["bundle"]) for r in bundles], shards)

    def table(kind: str) -> DataFrame:
        rows = [(name, shard) for (_, k, name), shard in placed.items() if k == kind]
        return F.broadcast(docs.sparkSession.createDataFrame(rows, f"__{kind} long, __{kind}_shard int"))

    rows = docs.select("*", group.alias("__group"), _bundle(group, shards).alias("__bundle"))
    found = rows.join(table("group"), "__group", "left").join(table("bundle"), "__bundle", "left")
    return (replace_columns(found, shard=F.coalesce("__group_shard", "__bundle_shard"))
            .drop("__group", "__bundle", "__group_shard", "__bundle_shard"))


def _bundle(group: Column, shards: int) -> Column:
    """A group's bundle: half of the groups are in level 0, a quarter in level 1, and so on."""
    level = F.least(F.bit_count(group.bitwiseAND(-group) - 1), F.lit(LEVELS))
    return (level * (shards * BUNDLES) + F.pmod(F.shiftright(group, LEVELS + 1), F.lit(shards * BUNDLES))).cast("long")


def schedule(pieces: list[tuple], shards: int) -> dict[tuple, int]:
    """The shard of each piece, a tuple that begins with its size: the largest first, each to the least load."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for piece in sorted(pieces, key=lambda p: (-p[0], p[1:])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + piece[0], shard))
        placed[piece] = shard
    return placed


def number_slots(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``slot``: a row's place in its ``shard``, without gaps from 0, by ``order``.

    Sorted over the whole cluster, so that no task holds a shard.  Rows that tie are
    numbered in any order.
    """
    rows = materialize(rows).withColumn("__row", F.monotonically_increasing_id())
    ranked = number_rows(rows, ["shard", order, "__row"], out="slot")
    counts = dict(rows.groupBy("shard").count().collect())
    before, start = 0, []
    for shard in sorted(counts):
        start.append((shard, before))
        before += counts[shard]
    starts = rows.sparkSession.createDataFrame(start, "shard int, __start long")
    return (ranked.join(F.broadcast(starts), "shard")
            .withColumn("slot", F.col("slot") - F.col("__start") - 1).drop("__start", "__row"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, text: str = "text") -> None:
    """Write ``docs`` as Parquet with one folder ``shard=N`` for each shard.

    A shard is written by several tasks, so that a large group of copies does not
    meet in one.
    """
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = assign_shards(docs, shards, text).withColumn("__part", F.spark_partition_id() % F.lit(8))
    rows.repartition(spread, "shard", "__part").drop("__part").write.partitionBy("shard").parquet(path)
