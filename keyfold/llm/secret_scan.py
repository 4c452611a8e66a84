"""Finding secrets with a trigram index.

Every rule is a regular expression.  The text it cannot match without gives a
Boolean query over trigrams: each clause lists alternatives, each alternative the
trigrams that must all be there.  The index has a posting for every document and
trigram that some rule asks for; intersecting postings leaves few documents on
which a rule has to be run.  A rule without mandatory trigrams runs on all.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.text import ascii_lower, attach, keyed, replace_columns

_parse = re._parser  # the standard library's own reading of a pattern
_MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates, left to right without overlap; a match counts
    if its group ``group`` has ``least`` characters or more."""

    name: str
    pattern: str
    least: int = 1
    group: int = 0


# The first three are the base kinds; the others have a fixed, issuer-made shape.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that must all hold; each holds if one of its trigram sets is complete.

    Letters are lower-cased.  An empty list means that nothing is mandatory.
    """
    clauses, current = [], {""}
    for node in [*_parse.parse(pattern), None]:
        exact = _strings(node) if node else None
        if exact is not None and len(current) * len(exact) <= _MOST_STRINGS:
            current = {a + b for a, b in product(current, exact)}
            continue
        clauses.append(current)
        current = exact if exact is not None else {""}
    queries = []
    for strings in clauses:
        sets = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            queries.append(sorted((s for s in sets if not any(o < s for o in sets)), key=sorted))
    return queries


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of a pattern can match, if they are few."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value)}
    if kind == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v) for _, v in value}
    if kind == "SUBPATTERN":
        return _joined(value[-1])
    if kind == "BRANCH":
        parts = [_joined(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind == "MAX_REPEAT" and value[1] == 1:
        inner = _joined(value[2])
        return None if inner is None else inner | ({""} if value[0] == 0 else set())
    return None


def _joined(nodes) -> set[str] | None:
    whole = {""}
    for node in nodes:
        part = _strings(node)
        if part is None or len(whole) * len(part) > _MOST_STRINGS:
            return None
        whole = {a + b for a, b in product(whole, part)}
    return whole


def trigram_index(docs: DataFrame, trigrams: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings ``_id``, ``_sum``, ``_gram``: which of ``trigrams`` each text has, in any case."""
    low = keyed(docs, doc_id, text).select("_id", "_sum", ascii_lower(F.col("_text")).alias("_low"))
    has = [F.when(F.contains("_low", F.lit(g)), F.lit(g)) for g in trigrams]
    return low.select("_id", "_sum", F.explode(F.array_compact(F.array(*has))).alias("_gram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], doc_id: str, text: str) -> DataFrame:
    """``_id``, ``_sum`` and ``_rules``: the indexed rules that can match there."""
    terms = [(rule.name, i, j, gram, len(grams), len(query))
             for rule in rules if (query := trigram_query(rule.pattern))
             for i, clause in enumerate(query) for j, grams in enumerate(clause) for gram in grams]
    spark = docs.sparkSession
    table = spark.createDataFrame(terms, "_rule string, _clause int, _choice int, _gram string, _grams int, _clauses int")
    postings = trigram_index(docs, sorted({t[3] for t in terms}), doc_id, text)
    # The terms are as many as the rules' own trigrams.
    matched = (postings.join(F.broadcast(table), "_gram")
               .groupBy("_id", "_sum", "_rule", "_clause", "_choice", "_grams", "_clauses").agg(F.count_distinct("_gram").alias("_n"))
               .filter("_n = _grams"))
    return (matched.groupBy("_id", "_sum", "_rule", "_clauses").agg(F.count_distinct("_clause").alias("_n"))
            .filter("_n = _clauses").groupBy("_id", "_sum").agg(F.collect_set("_rule").alias("_rules")))


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` plus ``secrets``: structs of ``start``, ``kind`` (place in ``rules``), ``end`` and ``name``.

    Positions count characters from 0, the end is exclusive, and the list is sorted
    by start, then kind.  Null and empty texts have none.  An input column
    ``secrets`` is replaced.
    """
    found = attach(docs, candidates(docs, rules, doc_id, text), doc_id, text)
    spans = []
    for kind, rule in enumerate(rules):
        possible = F.array_contains("__rules", rule.name) if trigram_query(rule.pattern) else F.col(text).rlike(rule.pattern)
        spans.append(F.when(possible, _spans(F.col(text), rule, kind)).otherwise(_none()))
    return replace_columns(found, secrets=F.sort_array(F.concat(*spans))).drop("__rules")


_SPAN = "struct<start:int,kind:int,end:int,name:string>"


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _spans(text: Column, rule: Rule, kind: int) -> Column:
    """Places of the rule's matches, from the lengths of the text between them."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def length(part: Column) -> Column:
        return F.coalesce(F.char_length(part["match"]), F.lit(0))

    def span(part: Column, end: Column) -> Column:
        return F.when(F.char_length(part["value"]) >= rule.least, F.struct(
            (end - length(part)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.lit(rule.name).alias("name")))

    def spans(found: Column) -> Column:
        ends = _running_sums(F.transform(found, lambda part: F.char_length(part["gap"]) + length(part)))
        return F.array_compact(F.zip_with(found, ends, span))

    return _once(parts, spans).cast(f"array<{_SPAN}>")


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, although lambdas in ``use`` name it again and again."""
    return F.transform(F.array(value), use)[0]


# Arrays grow by copying, so running sums are built in chunks of this many.
_CHUNK = 64


def _running_sums(lengths: Column) -> Column:
    """The sum of each element of an array of integers and all before it."""
    def grown(values: Column, start: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(
            values, F.struct(start.alias("at"), none.alias("all")),
            lambda seen, value: F.struct((seen["at"] + value).alias("at"),
                                         F.concat(seen["all"], F.array(seen["at"] + value)).alias("all")),
            lambda seen: seen["all"])

    def cut(values: Column) -> Column:
        last = F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / _CHUNK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(values, i * _CHUNK + 1, F.lit(_CHUNK)))

    def added(chunks: Column) -> Column:
        totals = F.transform(chunks, lambda chunk: F.aggregate(chunk, F.lit(0), lambda a, b: a + b))
        starts = F.concat(F.array(F.lit(0)), grown(totals, F.lit(0)))
        return F.flatten(F.zip_with(chunks, F.slice(starts, F.lit(1), F.size(chunks)), grown))

    return _once(_once(lengths, cut), added)
