"""Evidence of single words from class-conditional Kneser-Ney models.

Two word models, one of texts labelled toxic and one of the others, count how many
texts hold each word.  Both discount their own counts and fill the gap from one shared
backoff: how many different words a word follows in all documents.  A word's evidence
is the difference of its two log-probabilities, less what chance can explain at such
counts, so a word that few labelled texts hold says little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import materialize
from keyfold.llm.wordhash import Words, mix, slices

DISCOUNT = 0.75
# Standard deviations by which a word must be more frequent in toxic texts.
CHANCE = 2.0
# Scripts without spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def spelled(text: Column) -> Column:
    """The words of ``text`` in lower case, without punctuation, between single spaces.

    In scripts without spaces each two neighbouring characters are a word.
    """
    pairs = F.regexp_replace(text, f"({_UNSPACED})(?=({_UNSPACED}))", "$1$2 ")
    spaced = F.when(F.octet_length(text) == F.char_length(text), text).otherwise(pairs)
    return F.lower(F.regexp_replace(spaced, r"[^\p{L}\p{M}\p{N}]+", " "))


Evidence = tuple[np.ndarray, np.ndarray]


def learn_words(labelled: DataFrame, texts: DataFrame) -> Evidence:
    """The toxic words' sorted hashes and their evidence.

    ``labelled`` has ``_words``, as :func:`spelled` gives them, and ``_toxic``;
    ``texts`` has ``_words`` of all documents.
    """
    counts = labelled.select("_words", "_toxic").mapInArrow(_count, "word long, toxic long, plain long")
    return _evidence(materialize(
        counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))), texts)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other texts hold each word."""
    for batch in batches:
        for part in slices(batch, "_words"):
            words = Words(part.column("_words"))
            seen, which = np.unique(words.hash, return_inverse=True)
            text = np.repeat(np.arange(part.num_rows), words.counts())
            once = np.unique(text * max(len(seen), 1) + which)
            toxic = part.column("_toxic").to_numpy(zero_copy_only=False)[once // max(len(seen), 1)]
            word = once % max(len(seen), 1)
            sums = [np.bincount(word[rows], minlength=len(seen)) for rows in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(seen.astype(np.int64)), *(pa.array(n, pa.int64()) for n in sums)], ["word", "toxic", "plain"])


def _evidence(counts: DataFrame, texts: DataFrame) -> Evidence:
    """log P(word | toxic) - log P(word | not toxic), less ``CHANCE`` standard deviations.

    Only words for which this is above 0 are returned.
    """
    whole = counts.agg(*[f(c).alias(f"{c}_{n}") for c in ("toxic", "plain") for n, f in (
        ("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))]).first()
    if not whole["toxic_all"] or not whole["plain_all"]:
        return np.empty(0, np.int64), np.empty(0)
    # Most words are as frequent in both classes; their contexts need not be gathered.
    rate = F.log(F.col("toxic") / F.col("plain") * (whole["plain_all"] / whole["toxic_all"]))
    telling = counts.filter("toxic > 1").filter(
        (F.col("plain") == 0) | (rate > CHANCE * F.sqrt(1 / F.col("toxic") + 1 / F.col("plain"))))
    rows = telling.toPandas().sort_values("word")
    word = rows["word"].to_numpy(np.int64)
    pairs = texts.mapInArrow(
        _contexts(texts.sparkSession.sparkContext.broadcast(word)), "word long, pair long").distinct()
    after = materialize(pairs.groupBy("word").agg(F.count("*").alias("n")))
    known = after.filter("word is not null").toPandas()  # without nulls, as these would turn hashes into floats
    contexts = rows["word"].map(known.set_index("word")["n"]).to_numpy(np.float64)
    backoff = contexts / max(after.agg(F.sum("n")).first()[0] or 0, 1)
    # Half a text more on each side keeps the logarithms of small counts steady.
    logs, spread = [], 0.0
    for name in ("toxic", "plain"):
        total = whole[f"{name}_all"]
        expected = np.maximum(rows[name].to_numpy() - DISCOUNT, 0) + DISCOUNT * whole[f"{name}_kinds"] * backoff + 0.5
        logs.append(np.log(expected / total))
        spread = spread + 1 / expected
    evidence = logs[0] - logs[1] - CHANCE * np.sqrt(spread)
    return word[evidence > 0], evidence[evidence > 0]


def _contexts(shared):
    """All different pairs of neighbouring words, with the second where it is one of ``shared``."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_words"):
                words = Words(part.column("_words"))
                before = np.zeros(len(words.hash), np.uint64)
                before[1:] = words.hash[:-1]
                before[words.first[:-1][words.counts() > 0]] = 0
                pair = mix(before * np.uint64(31) + words.hash)
                pair, first = np.unique(pair, return_index=True)
                word = words.hash[first].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word, mask=_places(shared.value, word) < 0), pa.array(pair.astype(np.int64))], ["word", "pair"])
    return contexts


def _places(ordered: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where each asked value stands in ``ordered``, -1 if it does not."""
    if not len(ordered):
        return np.full(len(asked), -1)
    at = np.minimum(np.searchsorted(ordered, asked), len(ordered) - 1)
    return np.where(ordered[at] == asked, at, -1)


def strongest(column: pa.Array, known: Evidence) -> np.ndarray:
    """The evidence of each text's strongest word, 0 without any."""
    words = Words(column)
    peak, full = np.zeros(len(column)), words.counts() > 0
    if full.any():
        found = np.append(known[1], 0.0)[_places(known[0], words.hash.astype(np.int64))]
        peak[full] = np.maximum.reduceat(found, words.first[:-1][full])
    return peak
