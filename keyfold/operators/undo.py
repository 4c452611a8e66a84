"""Taking back one upload after others have been imported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions import catalog_key
from keyfold.operators.ids import materialize
from keyfold.schemas import PRODUCT_COLUMNS


def largest_import(report: DataFrame) -> int | None:
    """The successful upload with most records, the smallest id on ties; None without any."""
    best = report.filter("status = 'SUCCESS'").agg(F.max(F.struct("total", -F.col("upload_id")))).first()[0]
    return None if best is None else -best[1]


def undo_upload(before: DataFrame, after: DataFrame, records: DataFrame, upload_id: int) -> DataFrame:
    """``after`` without what ``upload_id`` wrote, where no later upload wrote over it.

    ``before`` and ``after`` are the catalog at both ends of a run and ``records`` those
    of its successful uploads (see :class:`keyfold.operators.imports.ImportRun`).  Rows that the
    upload changed get back their values from before it; rows that it inserted go.  An
    upload without applied records, such as a failed one, changes nothing.
    """
    # Both tables of keys are written, so that the planner sees how small one upload is and
    # leaves the feed and the catalogs in place.
    undone = materialize(records.filter(F.col("upload_id") == upload_id).select("key", F.col("seq").alias("_undone")).distinct())
    held = records.join(undone, "key")
    hit = materialize(held.groupBy("key", "_undone").agg(F.max("seq").alias("_last")).filter("_last = _undone").select("key"))
    values = F.struct("sku", "name", "description")
    old = (held.filter("seq < _undone").join(hit, "key", "left_semi")
           .groupBy("key").agg(F.max_by(values, F.struct("seq", -F.col("line_no"))).alias("_old")))
    first = (before.withColumn("key", catalog_key("sku")).join(hit, "key", "left_semi")
             .select("id", values.alias("_first")))
    rows = after.withColumn("key", catalog_key("sku"))
    kept = rows.join(hit, "key", "left_anti").select(*PRODUCT_COLUMNS)
    restored = (rows.select("id", "key", "active").join(hit, "key", "left_semi").join(old, "key", "left").join(first, "id", "left")
                .withColumn("_old", F.coalesce("_old", "_first")).filter("_old IS NOT NULL").select("id", "_old.*", "active"))
    return kept.unionByName(restored)
