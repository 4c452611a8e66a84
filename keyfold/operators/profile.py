"""Reports on uploads and feed records: shape, quality, keys and skew."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.functions import catalog_key, is_csv_name, trim_edges
from keyfold.operators.feed import (FIELD_COUNT, NULL_NAME, NULL_SKU, FeedView,
                                    admitted_uploads)
from keyfold.operators.scans import running_max_before

EXPECTED_HEADER = "name,sku,description"


def csv_discover(uploads: DataFrame) -> DataFrame:
    """Every upload with whether the import admits it (``.csv`` in any case)."""
    return uploads.select("upload_id", "stored_name",
                          is_csv_name("file_name").alias("admitted"))


def header_mismatch_report(uploads: DataFrame) -> DataFrame:
    """Admitted uploads whose first line is not exactly the expected header.

    kind: 'empty' (no first line), 'case' (the three names, other casing or
    spacing), 'order' (the three names in another order), 'extra' (the three
    names followed by more) or 'no_header' (the first line was data, which
    the import drops).
    """
    adm = admitted_uploads(uploads).filter(
        F.col("header").isNull() | (F.col("header") != F.lit(EXPECTED_HEADER)))
    parts = F.transform(F.split(F.col("header"), ",", -1), lambda p: F.lower(trim_edges(p)))
    expected = F.array(*[F.lit(x) for x in EXPECTED_HEADER.split(",")])
    first3 = F.slice(parts, 1, 3)
    kind = (
        F.when(F.col("header").isNull(), F.lit("empty"))
        .when(parts == expected, F.lit("case"))
        .when((F.size(parts) == 3) & (F.array_sort(parts) == F.array_sort(expected)),
              F.lit("order"))
        .when((F.size(parts) > 3) & (first3 == expected), F.lit("extra"))
        .otherwise(F.lit("no_header"))
    )
    return adm.select("upload_id", "header", kind.alias("kind"))


def feed_quality_profile(uploads: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Per upload, admitted or not: counts showing how clean its records are."""
    feed = FeedView(feed_rows)
    raw = feed_rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"))
    s = feed.shaped
    three = F.col("three")
    sku, name = F.col("sku"), F.col("name")
    stats = s.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("blank")).alias("blank"),
        F.count_if(~F.col("blank") & ~three).alias("bad_width"),
        F.count_if(three & sku.isNull()).alias("null_sku"),
        F.count_if(three & (sku == "")).alias("empty_sku"),
        F.count_if(three & sku.isNotNull() & (trim_edges(sku) != sku)).alias("padded_sku"),
        F.count_if(three & name.isNull()).alias("null_name"),
        F.count_if(three & (name == "")).alias("empty_name"),
        F.count_if(three & sku.isNotNull()).alias("with_sku"),
    )
    keys = feed.winners.groupBy("upload_id").agg(
        F.count_if(F.col("key").isNotNull()).alias("keys"))
    j = (uploads.select("upload_id").join(raw, "upload_id", "left")
         .join(stats, "upload_id", "left").join(keys, "upload_id", "left"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        "upload_id", z("records").alias("records"),
        (z("rows") - z("records")).alias("repeats"),
        z("blank").alias("blank"), z("bad_width").alias("bad_width"),
        z("null_sku").alias("null_sku"), z("empty_sku").alias("empty_sku"),
        z("padded_sku").alias("padded_sku"), z("null_name").alias("null_name"),
        z("empty_name").alias("empty_name"), z("keys").alias("keys"),
        (z("with_sku") - z("keys")).alias("dup_records"),
    )


def record_shape_check(uploads: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Admitted uploads with non-blank records whose field count is not 3."""
    feed = FeedView(feed_rows)
    bad = feed.shaped.filter(~F.col("blank") & ~F.col("three"))
    per = bad.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("bad_records"),
        F.min("line_no").alias("first_bad_line"),
        F.array_sort(F.collect_set("width")).alias("widths"))
    return per.join(admitted_uploads(uploads).select("upload_id"), "upload_id", "left_semi")


def check_feed_constraints(uploads: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """NOT NULL violations among each admitted upload's winning records."""
    feed = FeedView(feed_rows)
    w = feed.winners.join(admitted_uploads(uploads).select("upload_id"), "upload_id", "left_semi")
    skus = w.filter(F.col("sku").isNull()).select("upload_id", F.lit(NULL_SKU).alias("kind"), "line_no")
    names = w.filter(F.col("name").isNull()).select("upload_id", F.lit(NULL_NAME).alias("kind"), "line_no")
    return skus.unionByName(names)


def quarantine_feed_records(uploads: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Records that make an admitted upload's import fail, with the first reason."""
    feed = FeedView(feed_rows)
    s = feed.shaped.join(admitted_uploads(uploads).select("upload_id"), "upload_id", "left_semi")
    s = s.filter(~F.col("blank"))
    width = s.filter(~F.col("three")).select("upload_id", "line_no",
                                             F.lit(FIELD_COUNT).alias("reason"), "fields")
    skus = s.filter(F.col("three") & F.col("sku").isNull()).select(
        "upload_id", "line_no", F.lit(NULL_SKU).alias("reason"), "fields")
    winners = feed.winners.filter(F.col("key").isNotNull() & F.col("name").isNull()).select(
        "upload_id", "line_no")
    names = (s.filter(F.col("three") & F.col("sku").isNotNull() & F.col("name").isNull())
             .join(winners, ["upload_id", "line_no"], "left_semi")
             .select("upload_id", "line_no", F.lit(NULL_NAME).alias("reason"), "fields"))
    return width.unionByName(skus).unionByName(names)


def _key_records(feed_rows: DataFrame) -> DataFrame:
    """Three-field records with a non-NULL sku: upload_id, sku, key."""
    feed = FeedView(feed_rows)
    return feed.shaped.filter(F.col("three") & F.col("sku").isNotNull()).select(
        "upload_id", "sku", "key")


def sku_casing_variants(products: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Keys spelled in more than one exact way across catalog and feed."""
    recs = _key_records(feed_rows)
    from_feed = recs.groupBy("key", "sku").agg(F.count(F.lit(1)).alias("records"),
                                               F.lit(False).alias("cat"))
    from_cat = products.filter(F.col("sku").isNotNull()).select(
        catalog_key("sku").alias("key"), "sku", F.lit(0).cast("bigint").alias("records"),
        F.lit(True).alias("cat"))
    spell = from_feed.unionByName(from_cat).groupBy("key", "sku").agg(
        F.sum("records").alias("records"), F.max("cat").alias("cat"))
    per = spell.groupBy("key").agg(
        F.array_sort(F.collect_list("sku")).alias("spellings"),
        F.sum("records").cast("bigint").alias("records"),
        F.max("cat").alias("in_catalog"))
    return per.filter(F.size("spellings") >= 2)


def top_feed_keys(products: DataFrame, feed_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most records, exact; ties by key ascending."""
    recs = _key_records(feed_rows)
    per_upload = recs.groupBy("key", "upload_id").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_upload.groupBy("key").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("uploads"))
    top = per_key.orderBy(F.col("records").desc(), F.col("key").asc()).limit(k)
    # ``top`` holds at most k rows, so it may be broadcast against the catalog.
    hits = (products.select(catalog_key("sku").alias("key"))
            .join(F.broadcast(top.select("key")), "key", "left_semi")
            .distinct().withColumn("in_catalog", F.lit(True)))
    flagged = top.join(hits, "key", "left")
    order = Window.orderBy(F.col("records").desc(), F.col("key").asc())
    return flagged.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "key", "records", "uploads",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"))


def approx_distinct_feed_keys(feed_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per upload, plus all uploads (upload_id NULL).

    HyperLogLog++ sketches merge across tasks, so no key list is shuffled.
    """
    recs = _key_records(feed_rows)
    est = F.approx_count_distinct("key", rsd).cast("bigint").alias("approx_keys")
    per = recs.groupBy("upload_id").agg(est)
    total = recs.agg(est).select(F.lit(None).cast("bigint").alias("upload_id"), "approx_keys")
    return per.unionByName(total.filter(F.col("approx_keys") > 0))


# -- heavy hitters ---------------------------------------------------------------

def _misra_gries(column: str, counters: int):
    """Per partition, a Misra-Gries summary of ``column`` (at most ``counters`` keys).

    Every estimate is at most the true count and at least the true count minus
    (rows seen) / (counters + 1).  Batches are counted with Arrow kernels and
    folded into the summary, which is pruned by the (counters+1)-th count.
    """
    def run(batches):
        keys = np.array([], dtype=object)
        counts = np.array([], dtype=np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vc = pc.value_counts(batch.column(column))
            bk = vc.field("values").to_numpy(zero_copy_only=False)
            bc = vc.field("counts").to_numpy().astype(np.int64)
            if keys.size:
                merged = pa.table({"k": np.concatenate([keys, bk]),
                                   "c": np.concatenate([counts, bc])})
                g = merged.group_by("k").aggregate([("c", "sum")])
                keys = g.column("k").to_numpy(zero_copy_only=False)
                counts = g.column("c_sum").to_numpy().astype(np.int64)
            else:
                keys, counts = bk, bc
            if counts.size > counters:
                cut = np.partition(counts, counts.size - counters - 1)[counts.size - counters - 1]
                counts = counts - cut
                keep = counts > 0
                keys, counts = keys[keep], counts[keep]
        yield pa.RecordBatch.from_pydict({"key": list(keys), "est": counts},
                                         schema=pa.schema([("key", pa.string()),
                                                           ("est", pa.int64())]))
    return run


def approx_top_feed_keys(feed_rows: DataFrame, s: float = 0.01, error: float = 0.001) -> DataFrame:
    """Heavy-hitter keys: all above ``s`` of records, none below ``s - error``.

    Each task keeps a Misra-Gries summary with ``2 / error`` counters, so an
    estimate undercounts by at most ``error / 2`` of the records; the
    summaries are summed per key.  Keys with an estimate above
    ``(s - error / 2) * N`` are reported, which keeps every key above ``s``
    and none below ``s - error``, and each estimate is within ``error * N``.
    """
    recs = _key_records(feed_rows).select("key")
    counters = int(np.ceil(2.0 / error))
    summary = recs.mapInArrow(_misra_gries("key", counters), "key string, est long")
    est = summary.groupBy("key").agg(F.sum("est").cast("bigint").alias("est"))
    n = recs.count()
    return est.filter(F.col("est") > F.lit((s - error / 2) * n))


def late_upload_report(uploads: DataFrame) -> DataFrame:
    """Uploads that arrived after an upload with a larger id, with the lag."""
    u = uploads.select("upload_id", "uploaded_at",
                       F.unix_micros("uploaded_at").alias("_at"))
    scanned = running_max_before(u, ["upload_id"], "_at", "_prev_max")
    late = scanned.filter(F.col("_prev_max") > F.col("_at"))
    return late.select(
        "upload_id", "uploaded_at",
        F.floor((F.col("_prev_max") - F.col("_at")) / F.lit(1_000_000)).cast("bigint")
        .alias("lag_seconds"))
