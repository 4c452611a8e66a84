"""Allowing or blocking URLs by rules, and by character models where no rule fits.

URLs that a rule judges teach two variable-order Markov models, one of allowed and
one of blocked URLs.  Each predicts a character from up to five before it, mixing the
orders: every longer context adds its own counts to what the shorter ones expect.
Other URLs are judged by the difference of the two log-likelihoods per character.
The threshold is where judged URLs that the models have not seen are told apart best.
Every judged URL counts: three quarters are learned from and a quarter sets the threshold.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import ascii_lower, materialize, replace_columns
from keyfold.llm.wordhash import mix

ALLOW, BLOCK = "allow", "block"
# Host, path and verdict; a host stands for its subdomains too.
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Contexts and steps are told apart by hashes below this.  It bounds a model's size however
# many URLs it counts; beyond about as many different ones, rare ones share their counts.
HASHES = 2 ** 21
ORDER = 5
_CHARACTERS = 128
_AFTER = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple = RULES) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``evidence``.

    The longest fitting rule decides.  Elsewhere ``evidence``, the log-likelihood
    difference per character, must reach the threshold to allow the URL; it is null
    where a rule decided.  A URL that
    is null or has no ``://`` has an empty host and path and is blocked unless the
    models favour it.  Without judged URLs of both verdicts the evidence is 0 and
    allows.  Input columns of the new names are replaced.
    """
    whole = F.coalesce(F.col(url), F.lit(""))
    parts = replace_columns(pages, host=ascii_lower(F.regexp_extract(whole, _AFTER, 1)),
                            path=F.regexp_extract(whole, _AFTER, 2))
    by_rule = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    judged = replace_columns(parts, rule=_first(by_rule, lambda r: r[0] + r[1]), verdict=_first(by_rule, lambda r: r[2]))
    models, threshold = train(judged, url)
    shared = pages.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def evidence(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in urls:
            asked = part.dropna()
            yield pd.Series(_evidence(shared.value, asked.tolist()), asked.index).reindex(part.index)

    open_url = F.when(F.col("verdict").isNull(), F.coalesce(F.col(url), F.lit("")))
    scored = replace_columns(judged, evidence=evidence(open_url))
    return replace_columns(scored, verdict=F.coalesce(
        "verdict", F.when(F.col("evidence") >= threshold, ALLOW).otherwise(BLOCK)))


def _first(rules: list, value) -> Column:
    host, path = F.col("host"), F.col("path")
    fits = [((host == r[0]) | F.endswith(host, F.lit("." + r[0]))) & F.startswith(path, F.lit(r[1])) for r in rules]
    return F.coalesce(*[F.when(fit, F.lit(value(r))) for fit, r in zip(fits, rules, strict=True)], F.lit(None).cast("string"))


def _characters(url: str) -> str:
    """What the models read: small letters, every digit as 0, a start and an end."""
    return "\x02" + re.sub(r"[0-9]", "0", url.lower()) + "\x03"


class Model(NamedTuple):
    """What follows which context, all orders together; contexts are known by their hashes."""

    steps: np.ndarray     # sorted hashes of contexts with the character after them
    seen: np.ndarray      # how often each step was seen
    contexts: np.ndarray  # sorted hashes of contexts
    total: np.ndarray     # how many characters followed each context
    kinds: np.ndarray     # how many different ones


def train(judged: DataFrame, url: str) -> tuple[tuple[Model, Model] | None, float]:
    """Counts of both models over all judged URLs, and the threshold; a quarter of them sets that."""
    # URLs are short but dear to count, so few bytes must still make many tasks.
    tasks = int(judged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = materialize(judged.filter(F.col("verdict").isNotNull()).select(
        F.col(url).alias("url"), (F.col("verdict") == ALLOW).alias("good"),
        (F.xxhash64(F.lit("pick"), url) % 4 == 0).alias("held")).distinct().repartition(tasks))
    if known.select("good", "held").distinct().count() < 4:
        return None, 0.0
    counts = (known.filter("not held").select("url", "good")
              .mapInPandas(_count, "good boolean, step long, context long, seen long")
              .groupBy("good", "step").agg(F.min("context").alias("context"), F.sum("seen").alias("seen"))
              .toPandas())  # at most HASHES rows for each model
    models = tuple(_model(counts[counts["good"] == good].sort_values("step")) for good in (True, False))
    shared = judged.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def evidence(urls: pd.Series) -> pd.Series:
        return pd.Series(_evidence(shared.value, urls.tolist()))

    # Thousandths are fine enough for a threshold and keep this table short.
    held = (known.filter("held").groupBy(F.round(evidence("url"), 3).alias("value"))
            .agg(F.count_if("good").alias("goods"), F.count_if(~F.col("good")).alias("bads")).toPandas().sort_values("value"))
    goods, bads = held["goods"].sum(), held["bads"].sum()
    most, threshold, below, good_below, bad_below = -1.0, 0.0, -math.inf, 0, 0
    for value, good, bad in zip(held["value"], held["goods"], held["bads"], strict=True):  # from ``value`` on is allowed
        right = (goods - good_below) / goods + bad_below / bads
        if right > most:
            most, threshold = right, value if below == -math.inf else (value + below) / 2
        good_below, bad_below, below = good_below + good, bad_below + bad, value
    return models, float(threshold)


def _steps(urls: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Where each URL's characters begin, and per order: the characters with so many before
    them, the hashes of these contexts, and those of the contexts with the character."""
    texts = [_characters(u) for u in urls]
    code = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    length = np.array([len(t) for t in texts])
    place = np.arange(len(code)) - np.repeat(np.cumsum(length) - length, length)
    after = np.flatnonzero(place)  # all but the starts, which are never predicted
    at, context, orders = np.arange(len(after)), np.ones(len(after), np.uint64), []
    for order in range(ORDER + 1):
        if order:
            longer = place[after[at]] >= order
            at = at[longer]
            context = mix(context[longer] * np.uint64(31) + code[after[at] - order])
        step = mix(context + (code[after[at]] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        orders.append((at, (context % np.uint64(HASHES)).astype(np.int64), (step % np.uint64(HASHES)).astype(np.int64)))
    return np.cumsum(length - 1) - (length - 1), orders


def _counted(urls: list[str]) -> pd.DataFrame:
    """How often each step occurs in ``urls``, and its context."""
    _, orders = _steps(urls)
    steps = pd.DataFrame({"step": np.concatenate([o[2] for o in orders]), "context": np.concatenate([o[1] for o in orders])})
    return steps.groupby("step", as_index=False).agg(context=("context", "min"), seen=("context", "size"))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for good, part in batch.groupby("good"):
            yield _counted(part["url"].tolist()).assign(good=good)


def _model(counts: pd.DataFrame) -> Model:
    """The model of ``counts``, which are sorted by step."""
    seen = counts["seen"].to_numpy()
    contexts, which = np.unique(counts["context"].to_numpy(), return_inverse=True)
    return Model(counts["step"].to_numpy(), seen, contexts, np.bincount(which, seen), np.bincount(which))


def _learn(urls: list[str]) -> Model:
    return _model(_counted(urls))


def _found(ordered: np.ndarray, asked: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The ``values`` of each asked hash, 0 where ``ordered`` lacks it."""
    at = np.minimum(np.searchsorted(ordered, asked), len(ordered) - 1)
    known = ordered[at] == asked
    return [np.where(known, v[at], 0) for v in values]


def _evidence(models: tuple[Model, Model] | None, urls: list[str]) -> np.ndarray:
    """Per URL the log-likelihood difference of both models for each character."""
    if models is None or not urls:
        return np.zeros(len(urls))
    first, orders = _steps(urls)
    good, bad = (np.log(_chances(model, orders)) for model in models)
    return np.add.reduceat(good - bad, first) / np.diff(np.append(first, len(good)))


def _chances(model: Model, orders: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
    """P(character | those before it): each order is mixed with the one below it."""
    chance = np.full(len(orders[0][0]), 1 / _CHARACTERS)
    for at, context, step in orders:
        total, kinds = _found(model.contexts, context, model.total, model.kinds)
        seen, = _found(model.steps, step, model.seen)
        # A context that was never seen leaves the chance as it is.
        chance[at] = np.where(kinds > 0, (seen + kinds * chance[at]) / np.maximum(total + kinds, 1), chance[at])
    return chance
