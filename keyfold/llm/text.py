"""Column expressions and small helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.ids import materialize

# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
# One word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other letter keeps its case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def keyed(docs: DataFrame, doc_id: str, text: str, *more: Column) -> DataFrame:
    """Narrow ``docs`` to ``_id``, ``_sum`` and ``_text``, plus ``more``.

    ``_id`` (the id, null as the smallest long) and ``_sum`` (a hash of the
    text) name a row without nulls.  Rows with the same id but other texts stay
    apart, and exactly repeated rows share a name and so share their result.
    """
    return docs.select(*row_key(doc_id, text), F.col(text).alias("_text"), *more)


def row_key(doc_id: str, text: str) -> tuple[Column, Column]:
    """The columns ``_id`` and ``_sum`` of :func:`keyed`."""
    smallest = F.lit(-(2 ** 63)).cast("long")
    return (F.coalesce(F.col(doc_id).cast("long"), smallest).alias("_id"),
            F.xxhash64(F.col(text)).alias("_sum"))


def real_id(column: str = "_id") -> Column:
    """Undo the null replacement of :func:`keyed`."""
    return F.when(F.col(column) != F.lit(-(2 ** 63)).cast("long"), F.col(column))


def attach(docs: DataFrame, found: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Left-join ``found`` (one row per ``_id`` and ``_sum``) to ``docs``.

    ``found`` becomes the hashed side, so the wide text rows are not sorted.  Its
    columns get one more ``_`` in front, so that ``docs`` may have the same names;
    names that begin with two are reserved.
    """
    key_id, key_sum = row_key(doc_id, text)
    rows = docs.select("*", key_id.alias("__id"), key_sum.alias("__sum"))
    found = found.select(*[F.col(c).alias("_" + c) for c in found.columns])
    return rows.join(found.hint("shuffle_hash"), ["__id", "__sum"], "left").drop("__id", "__sum")


def replace_columns(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``; input columns of the same names are replaced."""
    return docs.withColumns(columns)


__all__ = ["SPACES", "WORD", "ascii_lower", "attach", "keyed", "materialize",
           "real_id", "replace_columns", "row_key"]
