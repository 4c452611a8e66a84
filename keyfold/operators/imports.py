"""Merging uploads into the catalog.

A single import updates every catalog row whose key occurs in the upload with
that key's winning record (``sku`` casing, ``name`` and ``description``, NULL
included; ``id`` and ``active`` stay), inserts each new key as an active row
numbered after the last id in code-point order of the key, and deletes
nothing.  A failed upload changes nothing.

A run applies many uploads one after the other in arrival order.  Whether an
upload fails depends only on its own records, so the run needs no loop:

* each key's final values come from the last successful upload holding it;
* a key missing from the catalog is created by the first successful upload
  holding it, and every later one updates it;
* ids are ``last_id`` plus the rank of ``(first upload's position, key)``
  over all created keys, which equals numbering each upload's new keys after
  the ids handed out before it.

All steps are joins and aggregations on the key, so the work spreads over the
cluster however many uploads there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions import catalog_key, truncated_percent
from keyfold.operators.feed import (FeedView, admitted_uploads, key_records, key_winners, record_groups,
                                    shape_records, upload_checks, upload_status)
from keyfold.operators.ids import (DEFAULT_BROADCAST_BYTES, estimated_bytes, materialize,
                                   number_rows)
from keyfold.schemas import PRODUCT_COLUMNS

# Written names and descriptions take about so many times the space of their keys.
TEXT_TO_KEY_BYTES = 4


def last_id_of(catalog: DataFrame) -> int:
    """The largest id in a catalog, 0 when it is empty."""
    value = catalog.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


def arrival_order(uploads: DataFrame) -> DataFrame:
    """Admitted uploads with ``seq``, their 1-based position in arrival order.

    Arrival is ``uploaded_at`` then ``upload_id``; ids alone are not in
    arrival order because some uploads arrive late.
    """
    admitted = admitted_uploads(uploads).select("upload_id", "uploaded_at")
    return number_rows(admitted, ["uploaded_at", "upload_id"], out="seq")


@dataclass
class ImportRun:
    """Everything a sequential run of imports produces."""

    catalog: DataFrame   # the final catalog, PRODUCT_COLUMNS
    report: DataFrame    # one row per admitted upload
    keys: DataFrame      # one row per key touched by a successful upload
    created: DataFrame   # one row per inserted product: id, key, first_upload
    last_id: DataFrame   # one row: the catalog's last id after the run
    records: DataFrame   # of successful uploads: upload_id, seq, line_no, key, sku, name, description


def single_upload_order(spark, upload_id: int) -> DataFrame:
    """The order table of a run made of one upload."""
    return spark.createDataFrame([(int(upload_id), 1)], "upload_id long, seq long")


def run_imports(catalog: DataFrame, order: DataFrame, feed_rows: DataFrame,
                last_id: int | None = None,
                broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> ImportRun:
    """Apply the uploads of ``order`` (upload_id, seq) one after the other.

    Each upload is all or nothing; ``seq`` gives the order.  Build ``order``
    with :func:`arrival_order` for admitted uploads in arrival order, or
    :func:`single_upload_order` for one upload.
    """
    if last_id is None:
        last_id = last_id_of(catalog)
    order = order.select("upload_id", "seq")
    # Whether an upload fails, and how many hold a key, needs no names or descriptions.
    groups = materialize(record_groups(key_records(feed_rows)))
    # Written, so that the planner knows that it is one small row per upload.
    status = materialize(upload_status(order, upload_checks(groups)).join(order, "upload_id"))
    good = status.filter("status = 'SUCCESS'").select("upload_id", "seq")
    held = groups.filter("three AND key IS NOT NULL").join(good, "upload_id").groupBy("key").agg(
        F.min("seq").alias("first_seq"), F.min_by("upload_id", "seq").alias("first_upload"),
        F.max_by("upload_id", "seq").alias("last_upload"), F.count(F.lit(1)).alias("uploads"))

    # The latest upload's earliest record; copies of a record change nothing.
    records = (shape_records(feed_rows.select("upload_id", "line_no", "fields")).filter("key IS NOT NULL")
               .join(good, "upload_id").select("upload_id", "seq", "line_no", "key", "sku", "name", "description"))
    last = records.groupBy("key").agg(
        F.max_by(F.struct("sku", "name", "description"), F.struct("seq", -F.col("line_no"))).alias("last"))
    per_key = held.join(last, "key")
    current = catalog.select(*PRODUCT_COLUMNS).withColumn("key", catalog_key("sku"))
    taken = current.select("key")
    if estimated_bytes(groups) * TEXT_TO_KEY_BYTES <= broadcast_bytes:
        per_key = materialize(per_key)
        if estimated_bytes(per_key) <= broadcast_bytes:
            # The uploads' keys fit in memory: rewrite the catalog map-side and
            # find the matched keys with a broadcast semi join, so the catalog
            # is never shuffled.
            per_key = F.broadcast(per_key)
            taken = taken.join(F.broadcast(per_key.select("key")), "key", "left_semi")
        held, last = per_key.drop("last"), per_key.select("key", "last")

    # Ids are given to keys alone; texts are moved once, when the catalog is read.
    created = number_rows(held.join(taken, "key", "left_anti").select("key", "first_seq", "first_upload"),
                          ["first_seq", "key"], out="rank")
    created = created.select((F.lit(last_id) + F.col("rank")).alias("id"), "key", "first_upload")
    rows = current.withColumn("is_new", F.lit(False)).unionByName(
        created.select("id", "key", F.lit(True).alias("active"), F.lit(True).alias("is_new")), allowMissingColumns=True)
    touched = F.col("last").isNotNull()
    final = rows.join(last, "key", "left").select(
        "id", *[F.when(touched, F.col(f"last.{c}")).otherwise(F.col(c)).alias(c) for c in ("sku", "name", "description")],
        "active")
    keys = rows.join(per_key, "key").select(
        "id", "key", "is_new",
        F.when(F.col("is_new"), F.col("first_upload")).alias("created_by"), "active",
        (F.col("uploads") - F.when(F.col("is_new"), 1).otherwise(0))
        .cast("bigint").alias("updates"),
        "last_upload",
        F.col("sku").alias("old_sku"), F.col("name").alias("old_name"), F.col("description").alias("old_description"),
        F.col("last.sku").alias("new_sku"), F.col("last.name").alias("new_name"),
        F.col("last.description").alias("new_description"),
    )

    made = (created.groupBy(F.col("first_upload").alias("upload_id"))
            .agg(F.count(F.lit(1)).alias("made")))
    ok = F.col("status") == "SUCCESS"
    report = status.join(made, "upload_id", "left").select(
        "upload_id", "seq", "status", "reason",
        F.when(ok, F.col("total")).alias("total"),
        F.when(ok, F.col("keys") - F.coalesce("made", F.lit(0))).alias("updated"),
        F.when(ok, F.coalesce("made", F.lit(0)).cast("bigint")).alias("created"),
        "error_type", "error",
    )
    new_last = created.agg(F.coalesce(F.max("id"), F.lit(last_id)).alias("last_id"))
    return ImportRun(final, report, keys, created, new_last, records)


# -- one upload --------------------------------------------------------------

def upload_winners(feed_rows: DataFrame, upload_id: int) -> FeedView:
    """The feed view of one upload; the filter reaches the Parquet scan."""
    return FeedView(feed_rows.filter(F.col("upload_id") == F.lit(upload_id)))


def update_matched(catalog: DataFrame, winners: DataFrame) -> DataFrame:
    """Catalog rows, with matched keys rewritten from their winners.

    Columns: PRODUCT_COLUMNS plus ``matched``.
    """
    w = winners.filter(F.col("key").isNotNull()).select(
        "key", F.col("sku").alias("w_sku"), F.col("name").alias("w_name"),
        F.col("description").alias("w_description"), F.lit(True).alias("hit"))
    joined = (catalog.withColumn("key", catalog_key("sku"))
              .join(w, "key", "left"))
    matched = F.coalesce(F.col("hit"), F.lit(False))
    return joined.select(
        "id",
        F.when(matched, F.col("w_sku")).otherwise(F.col("sku")).alias("sku"),
        F.when(matched, F.col("w_name")).otherwise(F.col("name")).alias("name"),
        F.when(matched, F.col("w_description"))
        .otherwise(F.col("description")).alias("description"),
        "active",
        matched.alias("matched"),
    )


def select_new(catalog: DataFrame, winners: DataFrame) -> DataFrame:
    """Winners whose key is in no catalog row; the NULL key never matches."""
    keys = catalog.select(catalog_key("sku").alias("key"))
    return winners.join(keys, "key", "left_anti").select(
        "key", "line_no", "name", "sku", "description")


def insert_new_products(catalog: DataFrame, winners: DataFrame,
                        last_id: int) -> DataFrame:
    """New keys as active rows numbered after ``last_id`` in key order."""
    fresh = select_new(catalog, winners).filter(F.col("key").isNotNull())
    numbered = number_rows(fresh, ["key"], out="rank")
    return numbered.select(
        (F.lit(last_id) + F.col("rank")).alias("id"), "sku", "name",
        "description", F.lit(True).alias("active"))


def import_preview(catalog: DataFrame, winners: DataFrame, last_id: int) -> DataFrame:
    """Per key of one upload: update or create, old and new values, the id."""
    cat = catalog.select(
        catalog_key("sku").alias("key"), F.col("id").alias("old_id"),
        F.col("sku").alias("old_sku"), F.col("name").alias("old_name"),
        F.col("description").alias("old_description"))
    w = winners.filter(F.col("key").isNotNull()).select(
        "key", F.col("sku").alias("new_sku"), F.col("name").alias("new_name"),
        F.col("description").alias("new_description"))
    joined = materialize(w.join(cat, "key", "left"))
    creates = number_rows(joined.filter(F.col("old_id").isNull()), ["key"], out="rank")
    creates = creates.withColumn("id", F.lit(last_id) + F.col("rank")).drop("rank")
    updates = joined.filter(F.col("old_id").isNotNull()).withColumn("id", F.col("old_id"))
    out = updates.unionByName(creates)
    differs = (
        ~F.col("new_sku").eqNullSafe(F.col("old_sku"))
        | ~F.col("new_name").eqNullSafe(F.col("old_name"))
        | ~F.col("new_description").eqNullSafe(F.col("old_description"))
    )
    is_update = F.col("old_id").isNotNull()
    return out.select(
        "key",
        F.when(is_update, F.lit("update")).otherwise(F.lit("create")).alias("action"),
        F.col("id").cast("bigint").alias("id"),
        "old_sku", "old_name", "old_description",
        "new_sku", "new_name", "new_description",
        F.when(is_update, differs).otherwise(F.lit(True)).alias("changed"),
    )


def imports_alone(catalog: DataFrame, uploads: DataFrame,
                  feed_rows: DataFrame) -> DataFrame:
    """Each admitted upload imported on its own into ``catalog``.

    Columns: upload_id, status, reason, total, updated, created.
    """
    # One pass: matched keys are counted together with the upload's other figures.
    keys = catalog.groupBy(catalog_key("sku").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    checks = upload_checks(FeedView(feed_rows).groups.join(keys, "key", "left"), hits=F.sum("rows"))
    status = upload_status(admitted_uploads(uploads), checks, "hits")
    ok = F.col("status") == "SUCCESS"
    updated = F.coalesce(F.col("hits"), F.lit(0)).cast("bigint")
    return status.select(
        "upload_id", "status", "reason",
        F.when(ok, F.col("total")).alias("total"),
        F.when(ok, updated).alias("updated"),
        F.when(ok, F.col("keys") - updated).alias("created"),
    )


def import_progress(summary: DataFrame) -> DataFrame:
    """Progress after the update stage and at the end of each successful import.

    ``int((x / total) * 100)`` truncated; an empty upload reports 0 and 100.
    """
    ok = summary.filter("status = 'SUCCESS'")
    return ok.select(
        "upload_id",
        truncated_percent(F.col("updated"), F.col("total"), 0).alias("after_update"),
        truncated_percent(F.col("updated") + F.col("created"), F.col("total"), 100)
        .alias("final"),
    )


def upload_writes(uploads: DataFrame, groups: DataFrame) -> DataFrame:
    """The records that successful uploads write, as upserts for a replay.

    ``groups`` are those of :func:`keyfold.operators.feed.record_groups`.  Columns: _time
    (arrival), _source (0), _seq, line_no, and those of
    :func:`keyfold.operators.replay.normalize_requests` but ``at``.
    """
    good = (upload_status(uploads, upload_checks(groups)).filter("status = 'SUCCESS'").select("upload_id")
            .join(uploads.select("upload_id", "uploaded_at"), "upload_id"))
    none = F.lit(None)
    return key_winners(groups).join(good, "upload_id").select(
        F.col("uploaded_at").alias("_time"), F.lit(0).alias("_source"), F.col("upload_id").alias("_seq"),
        none.cast("long").alias("request_id"), none.cast("string").alias("action"),
        none.cast("long").alias("product_id"), F.lit("upsert").alias("kind"), F.lit(False).alias("rejected"),
        "key", "sku", "name", "description", none.cast("boolean").alias("active"),
        F.lit(True).alias("sets_sku"), "upload_id", "line_no")
