"""The import jobs against the row-by-row model."""

import pytest

from oracle import rows_of
from model import Catalog, arrival, import_upload, upload_records
from keyfold.plans import imports as P


def _cmp_rows(rows):
    return sorted((r["id"], r["sku"], r["name"], r["description"], r["active"]) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    import os
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def model_run(spark, base):
    products = rows_of(spark, base, "products")
    uploads = rows_of(spark, base, "uploads")
    feed = rows_of(spark, base, "feed_rows")
    cat = Catalog(products)
    report = {}
    history = {}
    for seq, u in enumerate(arrival(uploads), 1):
        before = {i: dict(r) for i, r in cat.rows.items()}
        recs = upload_records(feed, u["upload_id"])
        res = import_upload(cat, recs)
        report[u["upload_id"]] = (seq,) + res
        if res[0] == "SUCCESS":
            keys = {f[1].lower() for _, f in recs if len(f) == 3}
            for r in cat.rows.values():
                if r["sku"].lower() in keys:
                    h = history.setdefault(r["id"], {"created_by": None, "updates": 0})
                    if r["id"] not in before:
                        h["created_by"] = u["upload_id"]
                    else:
                        h["updates"] += 1
                    h["last_upload"] = u["upload_id"]
    return products, cat, report, history


def test_import_uploads_matches_model(spark, base, model_run):
    _, cat, _, _ = model_run
    got = [r.asDict() for r in P.import_uploads(spark, base).collect()]
    assert _cmp_rows(got) == _cmp_rows(cat.rows.values())


def test_import_report_matches_model(spark, base, model_run):
    _, _, report, _ = model_run
    got = {r.upload_id: (r.seq, r.status, r.reason, r.total, r.updated, r.created)
           for r in P.import_report(spark, base).collect()}
    assert got == report


def test_product_update_counts(spark, base, model_run):
    _, _, _, history = model_run
    got = {r.id: (r.created_by, r.updates, r.last_upload)
           for r in P.product_update_counts(spark, base).collect()}
    want = {i: (h["created_by"], h["updates"], h["last_upload"]) for i, h in history.items()}
    assert got == want


def test_snapshot_diff(spark, base, model_run):
    products, cat, _, _ = model_run
    before = {r["id"]: r for r in products}
    want = {}
    for i, r in cat.rows.items():
        if i not in before:
            want[i] = ("created", [])
        else:
            diff = sorted(c for c in ("sku", "name", "description") if r[c] != before[i][c])
            if diff:
                want[i] = ("updated", diff)
    got = {r.id: (r.change, list(r.changed_columns)) for r in P.catalog_snapshot_diff(spark, base).collect()}
    assert got == want


def test_import_summary_each_alone(spark, base):
    products = rows_of(spark, base, "products")
    uploads = rows_of(spark, base, "uploads")
    feed = rows_of(spark, base, "feed_rows")
    want = {}
    for u in arrival(uploads):
        res = import_upload(Catalog(products), upload_records(feed, u["upload_id"]))
        want[u["upload_id"]] = (res[0], res[2], res[3], res[4])
    got = {r.upload_id: (r.status, r.total, r.updated, r.created)
           for r in P.import_summary(spark, base).collect()}
    assert got == want


def test_merge_paths_agree(spark, base):
    """The broadcast merge and the shuffle merge give the same run."""
    import os
    from pyspark.sql import functions as F
    from keyfold.operators import imports as imp

    products = spark.read.parquet(os.path.join(base, "products.parquet"))
    uploads = spark.read.parquet(os.path.join(base, "uploads.parquet"))
    feed = spark.read.parquet(os.path.join(base, "feed_rows.parquet"))
    small = imp.run_imports(products, imp.arrival_order(uploads), feed)
    big = imp.run_imports(products, imp.arrival_order(uploads), feed, broadcast_bytes=0)
    assert sorted(small.catalog.collect()) == sorted(big.catalog.collect())
    assert sorted(small.report.collect()) == sorted(big.report.collect())
    one = feed.agg(F.min("upload_id")).first()[0]
    a = imp.run_imports(products, imp.single_upload_order(spark, one), feed)
    b = imp.run_imports(products, imp.single_upload_order(spark, one), feed, broadcast_bytes=0)
    assert sorted(a.catalog.collect()) == sorted(b.catalog.collect())


def test_large_runs_write_keys_but_no_texts(spark):
    """Names and descriptions are moved once, when the catalog is read."""
    from pyspark.sql import functions as F
    from keyfold.operators import imports as imp
    from keyfold.session import checkpoint_root

    def written():
        stages = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{checkpoint_root(spark)}/keyfold-work/stage-*")
        return stages.agg(F.sum("length")).first()[0]

    text = F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(300)), lambda i: F.sha2(F.concat_ws("-", "id", i), 256)))
    feed = spark.range(200).select(F.lit(1).cast("long").alias("upload_id"), F.col("id").cast("int").alias("line_no"),
                                   F.array(F.lit("name"), F.concat(F.lit("S"), "id"), text).alias("fields"))
    catalog = spark.createDataFrame([(7, "s5", "old", None, False)], "id long, sku string, name string, description string, active boolean")
    order = imp.arrival_order(spark.sql("SELECT 1L AS upload_id, 'f.csv' AS file_name, timestamp'2026-01-01' AS uploaded_at"))
    before = written()
    run = imp.run_imports(catalog, order, feed, broadcast_bytes=0)
    assert written() - before < 1_000_000  # the texts are 3.8 million characters
    assert run.catalog.filter("length(description) = 19200").count() == 200
