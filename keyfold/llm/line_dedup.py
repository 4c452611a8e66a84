"""Removing lines that an earlier document already holds.

The hashes of all lines seen so far are kept in sorted runs, arranged in levels.
Documents arrive in batches of rising ids.  Each batch takes its distinct line
hashes, drops those that a run already has with a merge anti-join, and adds the rest
as a new run on the lowest level.  When a level holds two runs they are merged into
one run on the next, so a batch meets few runs however many came before.

Runs are bucketed tables: the same hash lies in the same bucket of each, so neither
joining nor merging them shuffles what is stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import (SPACES, ascii_lower, attach, keyed, materialize,
                              replace_columns)
from keyfold.session import work_path

MIN_CHARS = 10
BATCHES = 4
LINE = ["_line", "_check"]
# Lines with over one in this many of all rows are joined apart from the others.
COMMON = 1000


class LineRuns:
    """Sorted runs of line hashes with the document that first had each line."""

    def __init__(self):
        self.levels: list[DataFrame | None] = []

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of ``_line``, ``_check``, ``_id`` whose ids exceed all earlier ones."""
        fresh = lines.groupBy(*LINE).agg(F.min("_id").alias("_owner"))
        for run in self.runs():
            fresh = fresh.join(run.hint("merge"), LINE, "left_anti")
        self._store(fresh, 0)

    def runs(self) -> list[DataFrame]:
        return [run for run in self.levels if run is not None]

    def find(self, lines: DataFrame) -> DataFrame:
        """``lines`` with their ``_owner``, null for lines that no run has."""
        owners = [F.lit(None).cast("long")]
        for i, run in enumerate(self.runs()):
            lines = lines.join(run.withColumnRenamed("_owner", f"_owner{i}").hint("merge"), LINE, "left")
            owners.append(F.col(f"_owner{i}"))
        return lines.withColumn("_owner", F.coalesce(*owners)).drop(*[f"_owner{i}" for i in range(len(owners))])

    def _store(self, run: DataFrame, level: int) -> None:
        run = _sorted_run(run)
        if level == len(self.levels):
            self.levels.append(None)
        if self.levels[level] is None:
            self.levels[level] = run
            return
        # No line is in both, so one of the two owners is null.
        other, self.levels[level] = self.levels[level].withColumnRenamed("_owner", "_other"), None
        self._store(run.join(other.hint("merge"), LINE, "full").select(
            *LINE, F.coalesce("_owner", "_other").alias("_owner")), level + 1)


def _sorted_run(run: DataFrame) -> DataFrame:
    """``run`` written to the shared work folder in sorted buckets, one for each shuffle partition."""
    spark = run.sparkSession
    name = f"line_run_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (run.write.format("parquet").bucketBy(buckets, *LINE).sortBy(*LINE)
     .option("path", work_path(spark, "lines")).saveAsTable(name))
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name goes; the files have a path of their own
    return stored


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                min_chars: int = MIN_CHARS, batches: int = BATCHES) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends and with A-Z lower-cased.
    A line whose key has ``min_chars`` characters or more stays only in the document
    with the smallest id that holds it, there with all its repeats.  Shorter lines
    always stay.  A null or empty text is one empty line and stays as it is.  Rows
    without an id count as one document before all others, rows that share an id as
    one document.  Input columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    rows = keyed(docs, doc_id, text)
    # Lower-cased once for the whole text; trimmed per line, as blank lines count as positions.
    key = ascii_lower(F.col("_text"))
    lines = materialize(
        rows.select("_id", "_sum", F.posexplode(F.split(key, "\n", -1)).alias("_at", "_part"))
        .select("_id", "_sum", "_at", F.btrim("_part", F.lit(SPACES)).alias("_part"))
        .filter(F.char_length("_part") >= min_chars)
        .select("_id", "_sum", "_at", F.xxhash64("_part").alias("_line"), F.hash("_part").alias("_check")))
    seen = LineRuns()
    ranges, common = _survey(lines, batches)
    for low, high in ranges:
        seen.add(lines.filter(F.col("_id").between(low, high)))
    cut = (_with_owners(lines, seen, common).filter("_id > _owner")
           .groupBy("_id", "_sum").agg(F.sort_array(F.collect_set("_at")).alias("_cut")))
    found = attach(docs, cut, doc_id, text)
    all_lines = F.split(F.col(text), "\n", -1)
    return replace_columns(found, **{
        "n_lines": F.when(F.col(text).isNull(), 1).otherwise(F.size(all_lines)).cast("long"),
        "n_dropped": F.when(F.col("__cut").isNull(), 0).otherwise(F.size("__cut")).cast("long"),
        text: F.when(F.col("__cut").isNull(), F.col(text)).otherwise(
            F.array_join(_without(all_lines, F.col("__cut")), "\n")),
    }).drop("__cut")


def _survey(lines: DataFrame, batches: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Id ranges with about equally many lines, in rising order, covering every id; and very common lines."""
    share = [i / batches for i in range(1, batches)]
    found = lines.agg(F.percentile_approx("_id", share, 1000).alias("cuts"), F.count("*").alias("n"),
                      F.expr(f"approx_top_k(_line, {COMMON}, {10 * COMMON})").alias("top")).first()
    cuts = sorted({int(x) for x in found["cuts"] or []})
    edges = [-(2 ** 63), *[c + 1 for c in cuts], 2 ** 63 - 1]
    ranges = [(a, b - 1 if b != edges[-1] else b) for a, b in zip(edges, edges[1:], strict=False)]
    return ranges, [t["item"] for t in found["top"] or [] if t["count"] * COMMON > found["n"]]


def _with_owners(lines: DataFrame, seen: LineRuns, common: list[int]) -> DataFrame:
    """``lines`` with their ``_owner``.

    The owners of ``common`` lines, at most ``COMMON`` hashes, are sent to every
    executor, so that no task gets all rows of such a line.
    """
    if not common:
        return seen.find(lines)
    is_common = F.col("_line").isin(common)
    found = seen.find(lines.filter(~is_common))
    for run in seen.runs():
        owners = F.broadcast(run.filter(is_common))
        found = found.unionByName(lines.filter(is_common).join(owners, LINE).select(found.columns))
    return found


def _without(items: Column, cut: Column) -> Column:
    """``items`` without the sorted 0-based positions ``cut``: the slices between them."""
    ends = F.concat(cut, F.array(F.size(items)))
    spans = F.arrays_zip(F.concat(F.array(F.lit(-1)), cut).alias("a"), ends.alias("b"))
    return F.flatten(F.transform(
        spans, lambda s: F.slice(items, s["a"] + 2, s["b"] - s["a"] - 1)))


def shorten_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      length: str = "n_chars") -> DataFrame:
    """``docs`` with the columns it has, without repeated lines.

    ``length``, if there is such a column, becomes the length of a changed text.
    """
    cut = dedup_lines(docs, doc_id, text)
    if length in docs.columns:
        cut = cut.withColumn(length, F.when(F.col("n_dropped") > 0, F.char_length(text)).otherwise(F.col(length)))
    return cut.select(*docs.columns)
