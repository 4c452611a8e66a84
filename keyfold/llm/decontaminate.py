"""Finding benchmark text in documents with a prefix-filtered set join.

A benchmark window is ``window`` consecutive words of an item; a shorter item is
one window.  A document can only hold a window if it holds the window's rarest
word, so that word alone is its prefix: document words are joined with prefixes,
and a match is kept if the window fits between the ends of the document there and
all its words follow in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import ascii_lower, keyed, materialize, real_id, row_key

WINDOW = 10
# A word is a run of ASCII letters and digits and of everything beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Windows with at most this much text are sent to every executor; a larger set is
# joined by a shuffle on the prefix word.
BROADCAST_BYTES = 32 << 20


def words_of(text: Column) -> Column:
    """The words of ``text`` with A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(text), BETWEEN), "")


def find_benchmark_text(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``items``.

    ``n_hit`` counts the words inside some occurrence of a window, ``items`` lists
    the ids (as strings, sorted) of the items with an occurring window.  Texts
    without words have neither.  Items without words match nothing; an item without
    an id counts in ``n_hit`` alone.
    """
    found = _scan(docs, items, doc_id, text, item_id, item_text, window)
    return (docs.select(*row_key(doc_id, text)).join(found, ["_id", "_sum"])
            .select(real_id().alias("doc_id"), "n_words", "n_hit", "items"))


def _scan(docs: DataFrame, items: DataFrame, doc_id: str, text: str, item_id: str, item_text: str,
          window: int) -> DataFrame:
    windows = materialize(_windows(items, item_id, item_text, window))
    small = (windows.agg(F.sum(F.octet_length(F.array_join("_words", " "))).alias("n")).first()["n"] or 0) <= BROADCAST_BYTES
    sized = F.broadcast if small else (lambda df: df)
    rows = keyed(docs, doc_id, text).select(
        "_id", "_sum", F.coalesce(words_of(F.col("_text")), F.array().cast("array<string>")).alias("_all"))

    vocabulary = windows.select(F.explode("_words").alias("_word")).distinct()
    counts = materialize(rows.select(F.explode("_all").alias("_word"))
                         .join(sized(vocabulary), "_word").groupBy("_word").agg(F.count("*").alias("_n")))
    # An empty word ends each document and is looked for as well: its place is the
    # document's word count, so the words need not be split again to count them.
    end = docs.sparkSession.range(1).select(
        F.array(F.lit("")).alias("_words"), F.lit(None).cast("array<string>").alias("_items"),
        F.lit(0).alias("_offset"), F.lit("").alias("_rare"))
    prefixes = _rarest(windows, counts).unionByName(end)

    ended = rows.select("_id", "_sum", F.array_append("_all", F.lit("")).alias("_near"))
    places = ended.select("_id", "_sum", "_near", F.posexplode("_near").alias("_at", "_word"))
    if small:
        places = places.withColumn("_before", F.col("_at"))
    else:  # a shuffled word takes only the words around it along
        around = F.slice("_near", F.greatest(F.col("_at") - (window - 2), F.lit(1)), 2 * window - 1)
        places = places.select("_id", "_sum", "_at", "_word", around.alias("_near"),
                               F.least("_at", F.lit(window - 1)).alias("_before"))
    begin = F.col("_before") - F.col("_offset")
    hits = materialize(
        places.join(sized(prefixes), (F.col("_word") == F.col("_rare")) & (begin >= 0)
                    & (begin + F.size("_words") <= F.size("_near"))
                    & (F.slice("_near", begin + 1, F.size("_words")) == F.col("_words")))
        .select("_id", "_sum", (F.col("_at") - F.col("_offset")).alias("_from"),
                F.when(F.col("_rare") != "", F.size("_words")).alias("_length"), "_items"))

    ends = hits.filter("_length is null").groupBy("_id", "_sum").agg(F.first("_from").cast("long").alias("n_words"))
    hits = hits.filter("_length is not null")
    spans = (hits.groupBy("_id", "_sum", "_from").agg(F.max("_length").alias("_length"))
             .groupBy("_id", "_sum").agg(F.sort_array(F.collect_list(
                 F.struct("_from", (F.col("_from") + F.col("_length")).alias("_to")))).alias("_spans"))
             .select("_id", "_sum", _covered(F.col("_spans")).alias("_hit")))
    named = (hits.select("_id", "_sum", F.explode_outer("_items").alias("_item")).distinct()
             .groupBy("_id", "_sum").agg(F.sort_array(F.collect_list("_item")).alias("_found")))
    key = ["_id", "_sum"]
    return (ends.join(spans, key, "left").join(named, key, "left").select(
        *key, "n_words", F.coalesce("_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("_found", F.array().cast("array<string>")).alias("items")))


def _windows(items: DataFrame, item_id: str, item_text: str, window: int) -> DataFrame:
    """Each different window with the ids of its items."""
    words = items.select(F.col(item_id).cast("string").alias("_item"), words_of(F.col(item_text)).alias("_all"))
    last = F.greatest(F.size("_all") - (window - 1), F.lit(1))
    return (words.filter(F.size("_all") > 0)
            .select("_item", "_all", F.explode(F.sequence(F.lit(1), last)).alias("_start"))
            .select("_item", F.slice("_all", F.col("_start"), window).alias("_words"))
            .groupBy("_words").agg(F.collect_set("_item").alias("_items")))


def _rarest(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Windows with their rarest word and its place; those with an absent word go."""
    placed = windows.select("_words", "_items", F.posexplode("_words").alias("_offset", "_word"))
    return (placed.join(counts, "_word", "left").groupBy("_words")
            .agg(F.first("_items").alias("_items"), F.min(F.struct(
                F.coalesce("_n", F.lit(0)).alias("n"), "_offset", "_word")).alias("_least"))
            .filter("_least.n > 0")
            .select("_words", "_items", F.col("_least._offset").alias("_offset"), F.col("_least._word").alias("_rare")))


def _covered(spans: Column) -> Column:
    """Words under sorted spans, each word once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["_to"] - F.greatest(s["_from"], seen["upto"]), F.lit(0))).alias("n"),
        F.greatest(s["_to"], seen["upto"]).alias("upto")), lambda seen: seen["n"])


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window."""
    hit = (_scan(docs, items, doc_id, text, "item_id", "text", window).filter("n_hit > 0")
           .select(real_id().alias("_hit_id"), F.col("_sum").alias("_hit_sum")))
    same = docs[doc_id].eqNullSafe(F.col("_hit_id")) & (F.xxhash64(docs[text]) == F.col("_hit_sum"))
    return docs.join(hit.hint("shuffle_hash"), same, "left_anti")
