"""Quality rules judged per document and per host.

Every document is measured against a few rules.  Failures are then summed by host
and rule.  A host with few documents says little about itself, so its failure rate
is shrunk towards the rate of all hosts: a beta prior, fitted to the hosts' rates by
their mean and variance, adds its pseudo-counts to the host's own.  A host whose
shrunk rate is too high for some rule is rejected, and with it its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import SPACES, keyed, materialize, real_id

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_HOST_RATE = 0.5

# A document fails a rule where its condition holds.
RULES: dict[str, str] = {
    "symbols": "n_symbols > 0.25 * n_words",
    "exclamations": "n_exclamations > 0.3 * n_words",
    "repeated_lines": "n_dup_lines > 0.6 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}


def measure(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Per row ``_id``, ``_sum``, ``_host`` and the counts that the rules use."""
    whole = F.coalesce(F.col("_text"), F.lit(""))
    gap = r"[\x20\x09-\x0D]+"
    split = keyed(docs, doc_id, text, F.col(host).cast("string").alias("_host")).select(
        "_id", "_sum", "_host", whole.alias("_text"),
        F.array_remove(F.split(whole, gap), "").alias("_words"),
        F.filter(F.split(whole, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"))
    n = F.size("_words")
    windows = F.when(n > REPEAT_WINDOW, F.transform(
        F.slice("_words", 1, F.greatest(n - (REPEAT_WINDOW - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get("_words", i + k) for k in range(1, REPEAT_WINDOW)])))
    counted = split.select(
        "_id", "_sum", "_host", n.cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _count(F.col("_text"), SYMBOLS).alias("n_symbols"), _count(F.col("_text"), "!").alias("n_exclamations"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = counted.withColumn("_ordered", F.when(repeated, F.sort_array(F.transform(
        "_windows", lambda window, i: F.struct(window.alias("w"), i.alias("i")))))).drop("_windows")
    return (ordered.withColumn("_places", _repeated_places(F.col("_ordered"))).drop("_ordered")
            .withColumn("n_repeat_words", _covered(F.col("_places")).cast("long")).drop("_places"))


def _count(text: Column, characters: str) -> Column:
    """How many of ``characters`` there are in ``text``."""
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def _repeated_places(ordered: Column) -> Column:
    """Sorted starts of the windows that have an equal neighbour in ``ordered``."""
    places = F.transform(ordered, lambda x, k: F.when(
        (x["w"] == F.get(ordered, k - 1)["w"]) | (x["w"] == F.get(ordered, k + 1)["w"]), x["i"]))
    return F.sort_array(F.array_compact(places))


def _covered(places: Column) -> Column:
    """Words under windows that start at the sorted ``places``."""
    reach = F.transform(places, lambda p, k: F.least(
        F.lit(REPEAT_WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(REPEAT_WINDOW))))
    return F.coalesce(F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0))


def host_rates(measured: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``_host``, ``rule``, ``failures``, ``documents`` and the shrunk ``rate``."""
    sums = measured.groupBy("_host").agg(
        F.count("*").alias("documents"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()])
    per_rule = sums.select("_host", "documents", F.explode(F.create_map(
        *[x for name in rules for x in (F.lit(name), F.col(name))])).alias("rule", "failures"))
    own = F.col("failures") / F.col("documents")
    # Moments of the hosts' rates; a host counts by its documents.
    moments = per_rule.groupBy("rule").agg(
        (F.sum("failures") / F.sum("documents")).alias("mean"),
        (F.sum(own * own * F.col("documents")) / F.sum("documents")).alias("square"))
    spread = F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(1e-9))
    weight = F.greatest(F.col("mean") * (1 - F.col("mean")) / spread - 1, F.lit(1.0))
    prior = moments.select("rule", "mean", F.least(weight, F.lit(1e6)).alias("weight"))
    return per_rule.join(F.broadcast(prior), "rule").select(  # one row per rule
        "_host", "rule", "failures", "documents",
        ((F.col("failures") + F.col("mean") * F.col("weight")) / (F.col("documents") + F.col("weight"))).alias("rate"))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                  rules: dict[str, str] = RULES, max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per row of ``docs``: its counts, ``base_failed``, ``host_rejected`` and ``kept``.

    ``base_failed`` marks texts of under ten words or with over a fifth of their
    words in repeated windows.  ``kept`` needs a sound text, no failed rule and a
    host that is not rejected.  Null texts are empty; rows without a host share one.
    """
    measured = materialize(measure(docs, doc_id, text, host))
    rejected = host_rates(measured, rules).groupBy("_host").agg((F.max("rate") > max_host_rate).alias("host_rejected"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    sound = ~F.expr(" or ".join(f"({rule})" for rule in rules.values()))
    return (measured.join(rejected, measured["_host"].eqNullSafe(rejected["_host"])).select(
        real_id().alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & sound & ~F.col("host_rejected")).alias("kept"), "host_rejected"))
