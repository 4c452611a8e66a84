"""Constraint checks run before a table version is committed.

Spark does not enforce NOT NULL or uniqueness on files, so the table store checks the
rows of a new version and refuses to commit one with violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.functions import catalog_key
from keyfold.schemas import PRODUCTS


class ConstraintViolation(Exception):
    """A table version was refused because some rows break its constraints."""


def table_violations(table: DataFrame, schema: T.StructType = PRODUCTS) -> DataFrame:
    """One row per violation: kind, id, key, n.

    kinds: null_<column> for each column that ``schema`` requires (one per row, n = 1);
    dup_id (an id on several rows, key NULL); for tables with a sku also dup_key (a
    ``lower(sku)`` on several rows, id NULL).  One scan and one shuffle find them all.
    """
    no_id, no_key = F.lit(None).cast("long"), F.lit(None).cast("string")
    key = catalog_key("sku") if "sku" in schema.fieldNames() else no_key
    row = F.monotonically_increasing_id()

    def check(kind: str, applies, id_, key_, row_):
        return F.when(applies, F.struct(F.lit(kind).alias("kind"), id_.alias("id"), key_.alias("key"), row_.alias("row")))

    checks = [check(f"null_{f.name}", F.col(f.name).isNull(), F.col("id"), key, row)
              for f in schema.fields if not f.nullable]
    checks += [check("dup_id", F.col("id").isNotNull(), F.col("id"), no_key, no_id),
               check("dup_key", key.isNotNull(), no_id, key, no_id)]
    found = table.select(F.explode(F.filter(F.array(*checks), lambda c: c.isNotNull())).alias("c")).select("c.*")
    return (found.groupBy("kind", "id", "key", "row").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("row").isNotNull() | (F.col("n") > 1)).select("kind", "id", "key", "n"))


def require_valid(table: DataFrame, schema: T.StructType) -> None:
    """Raise ``ConstraintViolation`` when ``table`` breaks a constraint."""
    bad = table_violations(table, schema).limit(5).collect()
    if bad:
        raise ConstraintViolation(
            "table version refused: " + ", ".join(f"{r.kind}({r.id}, {r.key})" for r in bad))
