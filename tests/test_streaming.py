"""Streaming jobs survive restarts and replayed batches."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import rows_of
from model import replay_products
from keyfold.operators.delivery import RecordedTransport
from keyfold.plans import streams as plans
from keyfold.schemas import PRODUCTS
from keyfold.sources.ledger import ImportLedger
from keyfold.sources.tables import VersionedTable
from keyfold.streaming import deliveries as SD
from keyfold.streaming import requests as SR
from keyfold.streaming.imports import import_reports, stream_import


def _split(spark, base, name, parts, folder):
    """Write a table as ``parts`` Parquet files ordered by its first column."""
    df = spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    key = df.columns[0]
    bounds = df.agg(F.min(key), F.max(key)).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    paths = []
    for i in range(parts):
        lo = bounds[0] + i * step
        part = df.filter((F.col(key) >= lo) & (F.col(key) < lo + step))
        path = os.path.join(folder, f"part-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return df.schema, paths


def _forget_last_commit(ckpt):
    """Remove the newest batch commit (and its checksum) so a restart replays it."""
    commits = sorted(glob.glob(os.path.join(ckpt, "commits", "[0-9]*")),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), "." + os.path.basename(last) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)


def _land(paths, source, upto):
    """Move the first ``upto`` written parts into the stream's source folder."""
    os.makedirs(source, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(os.path.join(p, "*.parquet")):
            target = os.path.join(source, f"req-{i:03d}.parquet")
            if not os.path.exists(target):
                os.link(f, target)


def test_request_stream_restarts_and_replays(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    schema, parts = _split(spark, sf001, "product_requests", 4, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    store = VersionedTable(spark, os.path.join(work, "catalog"), PRODUCTS)
    store.register(os.path.join(sf001, "products.parquet"))
    ckpt = os.path.join(work, "ckpt")

    _land(parts, source, 2)
    SR.stream_product_requests(spark, source, schema, store, ckpt, files_per_batch=1)
    _forget_last_commit(ckpt)
    _land(parts, source, 4)
    SR.stream_product_requests(spark, source, schema, store, ckpt, files_per_batch=1)

    cat, _ = replay_products(rows_of(spark, sf001, "products"),
                             rows_of(spark, sf001, "product_requests"))
    got = sorted(tuple(r) for r in store.read().collect())
    want = sorted((r["id"], r["sku"], r["name"], r["description"], r["active"])
                  for r in cat.rows.values())
    assert got == want


def test_delivery_stream_one_result_per_delivery(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    schema, parts = _split(spark, sf001, "deliveries", 3, os.path.join(work, "parts"))
    source = os.path.join(work, "source")
    results = os.path.join(work, "results")
    ckpt = os.path.join(work, "ckpt")
    transport = RecordedTransport(spark.read.parquet(os.path.join(sf001, "replies.parquet")))
    _land(parts, source, 2)
    SD.stream_webhook_deliveries(spark, source, schema, transport, results, ckpt, files_per_batch=1)
    _forget_last_commit(ckpt)
    _land(parts, source, 3)
    SD.stream_webhook_deliveries(spark, source, schema, transport, results, ckpt, files_per_batch=1)
    raw = spark.read.parquet(results)
    assert raw.count() == raw.select("delivery_id").distinct().count()
    assert SD.delivery_results(spark, results).count() == len(rows_of(spark, sf001, "deliveries"))


def _products(store):
    return sorted(tuple(r) for r in store.read().collect())


def test_two_streams_on_one_store_both_take_effect(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, source = os.path.join(work, "landing"), os.path.join(work, "source")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.csv"), "w") as f:  # made up for the test
        f.write("name,sku,description\nBolt,B-1,steel\n")
    os.utime(os.path.join(landing, "a.csv"), (1, 1))  # landed long ago
    schema = "request_id long, requested_at timestamp, source string, action string, product_id long, " \
             "sku string, name string, description string, active boolean"
    spark.createDataFrame([(1, None, "api", "create", None, "N-1", "Nut", None, None)], schema).write.parquet(source)
    store = VersionedTable(spark, os.path.join(work, "catalog"), PRODUCTS)
    stream_import(spark, landing, store, os.path.join(work, "c1"))
    SR.stream_product_requests(spark, source, spark.read.parquet(source).schema, store, os.path.join(work, "c2"))
    assert [r["sku"] for r in store.read().orderBy("id").collect()] == ["B-1", "N-1"]


def test_write_that_died_before_its_marker_can_be_repeated(spark):
    work = tempfile.mkdtemp(prefix="store-")
    store = VersionedTable(spark, work, PRODUCTS)
    row = spark.createDataFrame([(1, "A", "a", None, True)], PRODUCTS)
    mark, store._mark = store._mark, lambda *a: (_ for _ in ()).throw(OSError("lost"))
    with pytest.raises(OSError):
        store.write(row)
    store._mark = mark
    assert store.latest() is None
    store.write(row)
    assert _products(store) == [tuple(row.first())]


def _csv(landing, name, at, data):
    """A made-up upload that landed ``at`` seconds after the first."""
    with open(os.path.join(landing, name), "wb") as f:
        f.write(data)
    os.utime(os.path.join(landing, name), (1_700_000_000 + at,) * 2)


def test_ledger_has_each_file_once_across_restarts(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, ckpt = os.path.join(work, "landing"), os.path.join(work, "ckpt")
    os.makedirs(landing)
    store = VersionedTable(spark, os.path.join(work, "catalog"), PRODUCTS)
    head = b"name,sku,description\n"
    _csv(landing, "a.csv", 1, b"")
    _csv(landing, "b.csv", 2, head + b"Bolt,B-1,steel\nNut,N-1,\n")
    _csv(landing, "c.CSV", 3, head + b"Bolt,B-2\n")
    _csv(landing, "note.txt", 3, b"not a feed")
    _csv(landing, "d.csv", 4, b"")
    _csv(landing, "e.csv", 5, head + b"Bolt,b-1,brass\n,,\n")
    stream_import(spark, landing, store, ckpt, files_per_batch=2)
    _forget_last_commit(ckpt)
    _csv(landing, "f.csv", 6, head + b"\xff\xfe,X-1,\n")
    _csv(landing, "g.csv", 7, head + b'"Nut,N-1,\n')
    _csv(landing, "h.csv", 8, head + b"Nut,n-1,brass\nRod,R-1,\nRod,r-1,\n")
    stream_import(spark, landing, store, ckpt, files_per_batch=2)
    _csv(landing, "i.csv", 9, b"")
    stream_import(spark, landing, store, ckpt, files_per_batch=2)
    rows = import_reports(store).orderBy("seq").collect()
    assert [(r.stored_name, r.seq, r.reason, r.total, r.updated, r.created) for r in rows] == [
        ("a.csv", 1, None, 0, 0, 0), ("b.csv", 2, None, 2, 0, 2), ("c.CSV", 3, "field_count", None, None, None),
        ("d.csv", 4, None, 0, 0, 0), ("e.csv", 5, "null_sku", None, None, None),
        ("f.csv", 6, "invalid_utf8", None, None, None), ("g.csv", 7, "unclosed_quote", None, None, None),
        ("h.csv", 8, None, 3, 1, 1), ("i.csv", 9, None, 0, 0, 0)]
    assert all((r.status == "FAILURE") == (r.error_type is not None) == (r.error is not None) for r in rows)
    assert ImportLedger(store).outcome("c.CSV").first()["error"] == "1 of 1 records do not have three fields"
    assert [r[1] for r in _products(store)] == ["B-1", "n-1", "R-1"]


def test_streams_read_tables_kept_as_files_or_folders(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("products", "product_requests", "deliveries", "replies"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for job in (plans.stream_product_requests, plans.stream_webhook_deliveries):
        assert sorted(job(spark, sf0001).collect(), key=repr) == sorted(job(spark, folder).collect(), key=repr)


def test_many_small_files_rewrite_the_catalog_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for i in range(60):
        _csv(landing, f"{i:02d}.csv", i, f"name,sku,description\nBolt {i},B-{i % 7},\n".encode())
    store = VersionedTable(spark, os.path.join(work, "catalog"), PRODUCTS)
    stream_import(spark, landing, store, os.path.join(work, "ckpt"))
    assert len(store.versions()) == 1
    assert import_reports(store).count() == 60
    assert [r[1:3] for r in _products(store)] == [(f"B-{i % 7}", f"Bolt {i}") for i in (56, 57, 58, 59, 53, 54, 55)]
