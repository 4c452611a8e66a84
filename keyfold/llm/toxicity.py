"""Toxicity scores from class-conditional Kneser-Ney models of characters and words.

Two character models, one of texts labelled toxic and one of the others, give the
probability of each character after the four before it.  Both discount their own
counts and fill the gap from one shared backoff: how many different contexts a
sequence follows in all documents.  A sequence that is rare in the labels, or that
only a few much copied texts hold, thus says little for either class.

A document's first measure is the difference of the two log-likelihoods per character,
taken over a window of text so that length does not thin it out; the highest window
counts.  Where toxic words are made of the same syllables as others, characters cannot
tell them apart; the second measure is the evidence of its strongest whole word.  A
logistic curve, fitted on labelled texts that the models have not seen, turns both
into a probability.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import keyed, materialize, real_id
from keyfold.llm.toxic_words import Evidence, learn_words, spelled, strongest
from keyfold.llm.wordhash import slices, text_bytes

# At most this many labelled rows of each class are learned from, picked by hash.
TRAINING_ROWS = 20_000
ORDER = 5
WINDOW = 12
# Gaps between texts: no sequence or window reaches from one into another.
_APART = WINDOW + ORDER
DISCOUNT = 0.75
_SYMBOLS = 32
_GRAMS = _SYMBOLS ** ORDER
_GAP, _DIGIT, _MARK = 26, 27, 28
_NONE, _TOXIC, _PLAIN, _HELD = 0, 1, 2, 3


def _alphabet() -> np.ndarray:
    """A symbol for each code point below 65,536: letters without case and accents,
    white space, digits, marks.  Letters of other scripts share the 26 codes."""
    table = np.empty(0x10000, np.uint8)
    for point in range(0x10000):
        character = chr(point)
        base = unicodedata.normalize("NFKD", character)[:1].lower() or character
        if "a" <= base <= "z":
            table[point] = ord(base) - 97
        elif character.isspace():
            table[point] = _GAP
        elif character.isdigit():
            table[point] = _DIGIT
        else:
            table[point] = point % 26 if character.isalpha() else _MARK
    return table


_TABLE: np.ndarray | None = None


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sequence that ends at each character, and each text's character offsets.

    ``_APART`` gaps stand before and after each text.
    """
    global _TABLE
    if _TABLE is None:
        _TABLE = _alphabet()
    data, offsets = text_bytes(column)
    lead = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters begun before a byte
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = _TABLE[np.where(points < 0x10000, points, 0x4E00)].astype(np.int32)
    n = len(offsets) - 1
    first = lead[offsets]
    padded = np.full(len(symbols) + (n + 1) * _APART, _GAP, np.int32)
    text = np.repeat(np.arange(n), np.diff(first))
    padded[np.arange(len(symbols)) + (text + 1) * _APART] = symbols
    grams = np.zeros(len(padded), np.int32)
    for back in range(ORDER):
        grams[back:] += padded[:len(padded) - back] << (5 * back)
    return grams, first + np.arange(1, n + 2) * _APART


def train(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
          rows: int = TRAINING_ROWS) -> tuple[tuple[np.ndarray, Evidence], np.ndarray]:
    """The evidence of every sequence and word, and the curve's two slopes and offset.

    ``labelled`` has ``doc_id`` and ``toxic``; rows with another label than 0 or 1
    are left out.  Three in four of the picked rows are counted, the others fit the curve.
    """
    ranked = labelled.filter(F.col("toxic").isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("_id"), F.col("toxic").cast("int").alias("_toxic"),
        F.xxhash64(F.lit("pick"), doc_id).alias("_pick"))
    sample = ranked.filter("_toxic = 1").orderBy("_pick", "_id").limit(rows).unionByName(
        ranked.filter("_toxic = 0").orderBy("_pick", "_id").limit(rows)).groupBy("_id").agg(
        F.max("_toxic").alias("_toxic"), F.first("_pick").alias("_pick"))
    role = F.when(F.pmod("_pick", F.lit(4)) == 0, _HELD + F.col("_toxic")).otherwise(
        F.when(F.col("_toxic") == 1, _TOXIC).otherwise(_PLAIN))
    roles = materialize(sample.select("_id", role.alias("_role")))
    texts = keyed(docs, doc_id, text).select("_id", "_text").join(
        F.broadcast(roles), "_id", "left")  # at most 2 * rows ids
    counts = (texts.select("_text", F.coalesce("_role", F.lit(_NONE)).alias("_role"))
              .mapInArrow(_count, "gram int, toxic long, plain long")
              .groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain")))
    known = texts.filter("_role is not null").withColumn("_words", spelled(F.col("_text")))
    words = learn_words(known.filter(F.col("_role") < _HELD).withColumn("_toxic", F.col("_role") == _TOXIC),
                        docs.select(spelled(F.col(text)).alias("_words")))
    evidence = _evidence(materialize(counts)), words
    shared = docs.sparkSession.sparkContext.broadcast(evidence)
    points = known.filter(F.col("_role") >= _HELD).mapInArrow(
        _peaks(shared, ["_role"]), "_role int, peak double, word double").toPandas()
    return evidence, _curve(points[["peak", "word"]].to_numpy(), (points["_role"] == _HELD + 1).to_numpy())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for part in slices(batch, "_text"):
            grams, first = _grams(part.column("_text"))
            role = np.zeros(len(grams), np.int8)
            roles = part.column("_role").to_numpy(zero_copy_only=False)
            # A text's sequences end at most ORDER characters after it.
            lengths = np.stack([np.diff(first) - WINDOW, np.full(len(roles), WINDOW)], 1)
            role[first[0]:first[-1]] = np.repeat(np.stack([roles, np.zeros_like(roles)], 1).ravel(), lengths.ravel())
            seen, which = np.unique(grams[ORDER:], return_inverse=True)
            role = role[ORDER:]
            parts.append((seen, np.bincount(which[role == _TOXIC], minlength=len(seen)),
                          np.bincount(which[role == _PLAIN], minlength=len(seen))))
        if parts:
            seen, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            sums = [np.bincount(which, np.concatenate([p[i] for p in parts]), len(seen)).astype(np.int64) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), *map(pa.array, sums)], ["gram", "toxic", "plain"])


def _evidence(counts: DataFrame) -> np.ndarray:
    """log P(character | context, toxic) - log P(character | context, not toxic).

    Sequences that neither class has shown are no evidence: 0.
    """
    # Contexts that the last characters follow in the corpus, each counted once.
    suffix = F.col("gram") % (_SYMBOLS ** (ORDER - 1))
    after = counts.groupBy(suffix.alias("suffix")).agg(F.count("*").alias("n"))
    total = after.groupBy(F.floor(F.col("suffix") / _SYMBOLS).alias("context")).agg(F.sum("n").alias("all"))
    shared = after.join(total, F.floor(after["suffix"] / _SYMBOLS) == total["context"]).select(
        "suffix", (F.col("n") / F.col("all")).alias("shared"))
    seen = counts.filter("toxic + plain > 0").withColumn("suffix", suffix).join(shared, "suffix")
    rows = seen.select("gram", "toxic", "plain", "shared").toPandas()  # at most _GRAMS rows
    gram, context = rows["gram"].to_numpy(), rows["gram"].to_numpy() // _SYMBOLS
    logs = []
    for name in ("toxic", "plain"):
        own = rows[name].to_numpy(np.float64)
        places, which = np.unique(context, return_inverse=True)
        whole = np.bincount(which, own, len(places))[which]
        kinds = np.bincount(which, own > 0, len(places))[which]
        with np.errstate(divide="ignore", invalid="ignore"):
            spare = np.where(whole > 0, DISCOUNT * kinds / whole, 1.0)
            held = np.where(whole > 0, np.maximum(own - DISCOUNT, 0) / whole, 0.0)
        logs.append(np.log(held + spare * rows["shared"].to_numpy()))
    table = np.zeros(_GRAMS, np.int8)
    table[gram] = np.clip(np.round((logs[0] - logs[1]) * 16), -127, 127)
    return table


def _peaks(shared, keep: list[str]):
    """The highest mean evidence in a window of each text, and that of its strongest word."""
    def peaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, known = shared.value
        for batch in batches:
            for part in slices(batch, "_text"):
                grams, first = _grams(part.column("_text"))
                sums = np.concatenate([[0], np.cumsum(sequences[grams], dtype=np.int64)])
                means = (sums[WINDOW:] - sums[:-WINDOW]) / (16 * WINDOW)
                # Windows begin in their text or just before it, and end before the next.
                spans = np.stack([first[:-1] - ORDER, first[1:] - _APART], 1).ravel()
                peak = np.maximum.reduceat(means, spans)[::2] if len(first) > 1 else np.empty(0)
                word = strongest(part.column("_words"), known)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(peak), pa.array(word)], [*keep, "peak", "word"])
    return peaks


def _curve(peaks: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slopes and offset of the logistic curve through the held texts, by Newton's method."""
    if toxic.all() or not toxic.any():
        return np.array([4.0, 1.0, -4.0])
    x = np.column_stack([peaks, np.ones(len(peaks))])
    at = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (toxic - p) - 0.05 * at
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3)
        step = np.linalg.solve(bend, slope)
        at += np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return at


def score_toxicity(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """One row per row of ``docs``: ``_id``, ``_sum`` of :func:`keyed` and ``score``, 0 to 1.

    Null and empty texts get the score of a text without evidence.
    """
    evidence, curve = train(docs, labelled, doc_id, text, rows)
    shared = docs.sparkSession.sparkContext.broadcast(evidence)
    slope, word_slope, offset = map(float, curve)
    total = F.col("peak") * slope + F.col("word") * word_slope + offset
    return (keyed(docs, doc_id, text).withColumn("_words", spelled(F.col("_text")))
            .mapInArrow(_peaks(shared, ["_id", "_sum"]), "_id long, _sum long, peak double, word double")
            .select("_id", "_sum", (1 / (1 + F.exp(-total))).alias("score")))


def training_labels(labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The labels to learn from; a fifth of the ids is held out to measure accuracy."""
    return labels.filter(~held_out(doc_id))


def held_out(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that score 0.5 or more."""
    toxic = (score_toxicity(docs, training_labels(labels, doc_id), doc_id, text).filter("score >= 0.5")
             .select(real_id().alias("_toxic_id"), F.col("_sum").alias("_toxic_sum")).distinct())
    same = docs[doc_id].eqNullSafe(F.col("_toxic_id")) & (F.xxhash64(docs[text]) == F.col("_toxic_sum"))
    return docs.join(toxic.hint("shuffle_hash"), same, "left_anti")
