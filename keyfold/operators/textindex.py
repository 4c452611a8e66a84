"""Searching a table for many terms at once.

Each term is a LIKE pattern, so plain joins cannot find its rows, and trying every term on
every row grows with their product.  Any row that matches holds all of the term's literal
text, and with it every piece (n-gram) of that text.  Rows are therefore listed by their
pieces, and each term is tried only on the rows that hold its rarest one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions import catalog_key, trim_edges
from keyfold.operators.feed import admitted_uploads
from keyfold.operators.ids import likely_rows, materialize
from keyfold.operators.search import SEARCH_COLUMNS, search_text
from keyfold.sources import hadoopfs
from keyfold.sources.tables import VersionedTable

# Lengths of pieces; a term uses the longest that its longest literal stretch can fill.
# Long pieces span words and so are rare.  Terms of wildcards alone use the empty piece,
# which every row has.
PIECE_LENGTHS = (8, 3, 1, 0)


def contains_pattern(term: Column) -> Column:
    """The LIKE pattern that finds ``term`` anywhere, its wildcards live.

    LIKE takes a backslash only before a wildcard or another backslash: others are
    dropped, and one at the end stands for itself.
    """
    escaped = F.regexp_replace(term, r"(?s)(\\[%_\\])|\\(.)|(\\)\z", "$1$2$3$3")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def literal_stretches(term: Column) -> Column:
    """The texts between a term's wildcards, in lower case."""
    found = F.regexp_extract_all(F.lower(term), F.lit(r"(?s)(?:[^%_\\]|\\.|\\\z)++"), F.lit(0))
    return F.transform(found, lambda s: F.regexp_replace(s, r"(?s)\\(.)", "$1"))


def pieces(text: Column, length: int) -> Column:
    """All distinct stretches of ``length`` characters; NULL has none."""
    if length == 0:
        return F.array(F.lit(""))
    found = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))
    return F.array_distinct(F.coalesce(found, F.array().cast("array<string>")))


def piece_index(df: DataFrame, lengths: list[int], columns: list[str] = SEARCH_COLUMNS) -> DataFrame:
    """One row per row of ``df`` and piece: piece, id."""
    held = [pieces(F.lower(F.col(c)), n) for c in columns for n in lengths]
    return df.select(F.explode(F.array_distinct(F.concat(*held))).alias("piece"), "id")


def likely_pieces(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``index`` with a piece of ``wanted``, and a few others with an equal hash.

    A text has many more pieces than any term asks for.  These are dropped where they are
    made, as only hashes of the wanted pieces are sent to every task.
    """
    return likely_rows(index, wanted, ["piece"])


def search_terms(df: DataFrame, terms: DataFrame, columns: list[str] = SEARCH_COLUMNS) -> DataFrame:
    """Every match of every term: term, id.

    ``terms`` has a column ``term`` of distinct texts.  A row matches when any of
    ``columns`` contains the term, ignoring case; a NULL column matches nothing.
    """
    stretches = terms.select("term", literal_stretches(F.col("term")).alias("stretches"))
    longest = F.coalesce(F.array_max(F.transform("stretches", F.length)), F.lit(0))
    fitting = reduce(lambda rest, n: F.when(longest >= n, F.lit(n)).otherwise(rest), sorted(PIECE_LENGTHS), F.lit(0))
    stretches = materialize(stretches.withColumn("length", fitting))
    lengths = sorted(r[0] for r in stretches.select("length").distinct().collect())  # at most one per piece length
    if not lengths:
        return terms.select("term", F.lit(None).cast("long").alias("id")).limit(0)
    needed = reduce(lambda rest, n: F.when(F.col("length") == n, F.flatten(F.transform("stretches", lambda s: pieces(s, n))) if n
                                           else pieces(F.lit(""), 0)).otherwise(rest), lengths, F.array().cast("array<string>"))
    needed = stretches.select("term", F.explode(F.array_distinct(needed)).alias("piece"))
    wanted = needed.select("piece").distinct()
    index = materialize(likely_pieces(piece_index(df, lengths, columns), wanted).join(wanted, "piece", "left_semi"))
    frequency = index.groupBy("piece").agg(F.count(F.lit(1)).alias("rows"))
    # A piece that no row holds has frequency 0, comes first and rules its term out.
    rarest = (needed.join(frequency, "piece", "left")
              .groupBy("term").agg(F.min(F.struct(F.coalesce("rows", F.lit(0)), "piece")).alias("rarest"))
              .select("term", "rarest.piece"))
    candidates = rarest.join(index, "piece").select("term", "id")
    hit = reduce(lambda a, b: a | b, [F.coalesce(F.ilike(F.col(c), contains_pattern(F.col("term"))), F.lit(False)) for c in columns])
    return candidates.join(df.select("id", *columns), "id").filter(hit).select("term", "id")


class SearchIndex:
    """The pieces of a versioned table's rows, stored so that a search reads few of them.

    Each version of the table adds the pieces of the rows that it changed, as files sorted
    by piece; a search for one term reads only the stretches of these files that hold the
    term's pieces.  Pieces of text that a row no longer has stay, which costs a comparison
    but never changes a result, as every row found is compared with the term.
    """

    LENGTH = 3

    def __init__(self, store: VersionedTable, root: str, columns: list[str] = SEARCH_COLUMNS):
        self.store, self.root, self.columns = store, root.rstrip("/"), columns
        self.spark = store.spark

    def _written(self) -> dict[str, int]:
        """Complete folders of pieces, and the table version that each belongs to."""
        names = [n for n in hadoopfs.list_names(self.spark, self.root) if n.startswith("v=")]
        return {f"{self.root}/{n}": int(n[2:].split("-")[0]) for n in names
                if "_SUCCESS" in hadoopfs.list_names(self.spark, f"{self.root}/{n}")}

    def refresh(self) -> None:
        """Add the rows that changed since the version indexed last."""
        latest, indexed = self.store.latest(), max(self._written().values(), default=None)
        if latest is None or latest.version == indexed:
            return
        rows = self.store.read(latest).select("id", *self.columns)
        if indexed is not None:
            before = next(v for v in self.store.newest_first() if v.version == indexed)
            rows = rows.exceptAll(self.store.read(before).select("id", *self.columns))
        (piece_index(rows, [self.LENGTH], self.columns).repartitionByRange("piece").sortWithinPartitions("piece", "id")
         .write.parquet(f"{self.root}/v={latest.version:08d}-{uuid.uuid4().hex[:8]}"))

    def search(self, term: str) -> DataFrame:
        """The same rows as :func:`keyfold.operators.search.search_text` on the latest version.

        Terms without a literal stretch of three characters are compared with every row.
        """
        self.refresh()
        rows = self.store.read()
        if not term:
            return rows
        stretches = literal_stretches(F.lit(term))
        needed = self.spark.range(1).select(F.array_distinct(F.flatten(
            F.transform(stretches, lambda s: pieces(s, self.LENGTH))))).first()[0]
        if needed and self.store.latest() is not None:
            listed = (self.spark.read.parquet(*self._written()).filter(F.col("piece").isin(needed))
                      .groupBy("id").agg(F.count_distinct("piece").alias("n")).filter(F.col("n") == len(needed)))
            rows = rows.join(listed.select("id"), "id", "left_semi")
        return search_text(rows, term, self.columns)


def relisted_products(products: DataFrame, uploads: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Products that a search finds by a name which uploads list under a new sku.

    Columns: name, id, new_keys (distinct new skus with that name, ignoring case).
    """
    records = (feed_rows.filter(F.size("fields") == 3).join(admitted_uploads(uploads).select("upload_id"), "upload_id", "left_semi")
               .select(trim_edges(F.col("fields")[0]).alias("name"), catalog_key(F.col("fields")[1]).alias("key"))
               .filter("name <> '' AND key IS NOT NULL").distinct())
    fresh = records.join(products.select(catalog_key("sku").alias("key")), "key", "left_anti")
    names = materialize(fresh.groupBy("name").agg(F.count(F.lit(1)).alias("new_keys")))
    found = search_terms(products, names.select(F.col("name").alias("term")))
    return found.withColumnRenamed("term", "name").join(names, "name").select("name", "id", "new_keys")
