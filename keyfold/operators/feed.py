"""Upload records: deduplication, shape checks, winners and upload status.

``feed_rows`` holds each upload's records split into fields by position.  The
import reads the fields as ``name, sku, description`` whatever the header
says.  A re-delivered record repeats its ``(upload_id, line_no)`` exactly, so
records are the distinct pairs.  An empty field list is a blank line and is
skipped; any other record without exactly three fields fails its upload.

Within an upload the case-insensitive key is ``lower(sku)`` and the record
with the smallest ``line_no`` wins its key.  An upload imports only if every
non-blank record has three fields, no sku is NULL and no winner has a NULL
name; otherwise it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions import catalog_key, is_csv_name
from keyfold.operators.ids import materialize

FIELD_COUNT = "field_count"
NULL_SKU = "null_sku"
NULL_NAME = "null_name"


def admitted_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose file name ends in ``.csv`` in any case."""
    return uploads.filter(is_csv_name("file_name"))


def feed_records(feed_rows: DataFrame) -> DataFrame:
    """Distinct ``(upload_id, line_no)`` records.

    Rows sharing ``(upload_id, line_no)`` are exact copies, so a plain
    ``distinct`` over the three columns is the same as keeping one row per
    pair, and it runs as a hash aggregate with a map-side combine.
    """
    return feed_rows.select("upload_id", "line_no", "fields").distinct()


def shape_records(records: DataFrame) -> DataFrame:
    """Add width flags and the positional fields of three-field records."""
    width = F.size("fields")
    three = width == 3

    def field(i: int):
        return F.when(three, F.try_element_at("fields", F.lit(i)))

    return (
        records.withColumn("width", width)
        .withColumn("blank", width == 0)
        .withColumn("three", three)
        .withColumn("name", field(1))
        .withColumn("sku", field(2))
        .withColumn("description", field(3))
        .withColumn("key", catalog_key("sku"))
    )


def key_records(feed_rows: DataFrame) -> DataFrame:
    """Distinct records as :func:`shape_records` gives them, but narrow.

    Names are cut to '' and skus and descriptions are left out: enough to tell which
    uploads fail and which keys they hold.
    """
    return (shape_records(feed_rows).select("upload_id", "line_no", "blank", "three", "key",
                                            F.when(F.col("name").isNotNull(), F.lit("")).alias("name")).distinct()
            .withColumns({"sku": F.lit(None).cast("string"), "description": F.lit(None).cast("string")}))


def record_groups(shaped: DataFrame) -> DataFrame:
    """One pass over the records: a row per upload, shape and key.

    Three-field records group by ``key`` (NULL skus together) and keep the
    earliest record as ``w``; all other records of an upload fall into one
    group with ``three`` false, counting blanks apart.  The minimum of a
    struct led by ``line_no`` and the counts are ordinary aggregates, so a
    hot key is combined map-side before the shuffle.
    """
    w = F.min(F.when(F.col("three"), F.struct("line_no", "name", "sku", "description")))
    return shaped.groupBy("upload_id", "three", "key").agg(
        w.alias("w"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("blank")).alias("blank"))


def key_winners(groups: DataFrame) -> DataFrame:
    """One row per upload and key of three-field records: the earliest record.

    Columns: upload_id, key, line_no, name, sku, description, n.
    """
    return groups.filter("three").select(
        "upload_id", "key", "w.line_no", "w.name", "w.sku", "w.description", "n")


def upload_checks(groups: DataFrame, **counts: Column) -> DataFrame:
    """Per upload with records: counts and the first reason its import fails.

    Further aggregates over the groups may be given as ``counts``, to be taken in the same pass.

    Columns: upload_id, total (non-blank records), keys (distinct non-NULL
    keys), reason, error_type and error (all NULL when the import would succeed).
    """
    three = F.col("three")
    per = groups.groupBy("upload_id").agg(
        (F.sum("n") - F.sum("blank")).alias("total"),
        F.sum(F.when(~three, F.col("n") - F.col("blank")).otherwise(0)).alias("bad_width"),
        F.sum(F.when(three & F.col("key").isNull(), F.col("n")).otherwise(0)).alias("null_skus"),
        F.count_if(three & F.col("w.name").isNull()).alias("null_names"),
        F.count_if(three & F.col("key").isNotNull()).alias("keys"),
        *[c.alias(name) for name, c in counts.items()],
    )
    reason = (
        F.when(F.col("bad_width") > 0, F.lit(FIELD_COUNT))
        .when(F.col("null_skus") > 0, F.lit(NULL_SKU))
        .when(F.col("null_names") > 0, F.lit(NULL_NAME))
    )
    error_type = (F.when(reason == FIELD_COUNT, F.lit("FieldCountError"))
                  .when(reason.isNotNull(), F.lit("NotNullViolation")))
    error = (
        F.when(reason == FIELD_COUNT, F.format_string("%d of %d records do not have three fields", "bad_width", "total"))
        .when(reason == NULL_SKU, F.format_string("%d of %d records have no sku", "null_skus", "total"))
        .when(reason == NULL_NAME, F.format_string("%d of %d products have no name", "null_names", "keys"))
    )
    return per.select("upload_id", F.col("total").cast("bigint").alias("total"),
                      F.col("keys").cast("bigint").alias("keys"), reason.alias("reason"),
                      error_type.alias("error_type"), error.alias("error"), *counts)


class FeedView:
    """The records of a feed and, from one grouping pass, winners and checks.

    ``groups`` is written once when ``materialized`` is set, so jobs that
    need both the winners and the per-upload checks read the feed once.
    """

    def __init__(self, feed_rows: DataFrame, materialized: bool = False):
        self.records = feed_records(feed_rows)
        self.shaped = shape_records(self.records)
        groups = record_groups(self.shaped)
        if materialized:
            groups = materialize(groups)
        self.groups = groups
        self.winners = key_winners(groups)
        self.checks = upload_checks(groups)


def upload_status(uploads: DataFrame, checks: DataFrame, *more: str) -> DataFrame:
    """Every given upload with its check results; no records means success.

    Columns: upload_id, total, keys, reason, error_type, error, status, and ``more`` of ``checks``.
    """
    joined = uploads.select("upload_id").join(checks, "upload_id", "left")
    return joined.select(
        "upload_id",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        "reason", "error_type", "error",
        F.when(F.col("reason").isNull(), F.lit("SUCCESS"))
        .otherwise(F.lit("FAILURE")).alias("status"),
        *more,
    )
