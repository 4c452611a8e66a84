"""Resolving many ids or keys against a table at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions import catalog_key


def lookup_by_id(table: DataFrame, ids: DataFrame, id_column: str,
                 columns: list[str], table_id: str = "id") -> DataFrame:
    """One row per distinct non-NULL id: ``found`` and the row's columns.

    Ids and table rows meet in one join on the id; both sides stay
    distributed.
    """
    wanted = ids.select(id_column).filter(F.col(id_column).isNotNull()).distinct()
    rows = table.select(F.col(table_id).alias(id_column), *columns,
                        F.lit(True).alias("_hit"))
    joined = wanted.join(rows, id_column, "left")
    return joined.select(id_column,
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
                         *columns)


def lookup_by_key(catalog: DataFrame, skus: DataFrame, column: str = "sku") -> DataFrame:
    """One row per distinct non-NULL requested sku with the matching row.

    Keys compare after Unicode lower-casing on both sides and no trimming.
    Columns: sku (as requested), id and stored_sku (NULL when no row matches).
    """
    wanted = (skus.select(F.col(column).alias("sku")).filter(F.col("sku").isNotNull())
              .distinct().withColumn("key", catalog_key("sku")))
    rows = catalog.select(catalog_key("sku").alias("key"), "id",
                          F.col("sku").alias("stored_sku"))
    return wanted.join(rows, "key", "left").select("sku", "id", "stored_sku")
