"""Uploads and requests replayed together against the row-by-row model."""

import datetime
import os
import random
import tempfile

import pytest
from model import rebuild

from keyfold.operators.constraints import ConstraintViolation
from keyfold.operators.rebuild import rebuild_catalog
from keyfold.schemas import PRODUCTS
from keyfold.sources.tables import VersionedTable


def _rows(rows):
    return sorted((r["id"], r["sku"], r["name"], r["description"], r["active"]) for r in rows)


def _logs(seed):
    """Made-up uploads and requests over a few keys, with clocks that run behind."""
    rnd = random.Random(seed)
    start = datetime.datetime(2026, 1, 1)

    def at(i):
        return start + datetime.timedelta(minutes=i - rnd.choice([0, 0, 0, 20]))
    skus = ["ab-1", "AB-1", "cd-2", "Cd-2", "ef-3", "gh-4", ""]
    requests = [(i, at(2 * i), "api", act, None if act == "create" else rnd.choice([None, *range(1, 16)]) if act == "save"
                 else rnd.randint(1, 15), rnd.choice(skus), rnd.choice(["n1", "n2", None]), rnd.choice(["d", "", None]),
                 rnd.choice([True, False, None]))
                for i in range(1, 90) for act in [rnd.choice(["create", "update", "toggle", "delete", "delete", "save"])]]
    uploads = [(i, rnd.choice(["a.csv", "b.CSV", "c.txt"]), f"{i}-x.csv", at(rnd.randint(0, 200))) for i in range(1, 16)]
    feed = [(i, line, [rnd.choice(["u1", "u2"]), rnd.choice(skus), rnd.choice([None, "from a file"])])
            for i, *_ in uploads for line in range(1, rnd.randint(1, 6))]
    feed += [(3, 9, ["too", "short"]), (5, 9, ["no sku", None, None]), (6, 9, [])]
    return uploads, feed, requests


@pytest.mark.parametrize("seed", [1, 2])
def test_random_logs(spark, seed):
    uploads, feed, requests = _logs(seed)
    tables = [([(1, "AB-1", "first", None, True), (3, "CD-2", "third", "x", True)], PRODUCTS),
              (uploads, "upload_id long, file_name string, stored_name string, uploaded_at timestamp"),
              (feed, "upload_id long, line_no int, fields array<string>"),
              (requests, "request_id long, requested_at timestamp, source string, action string, product_id long, "
                         "sku string, name string, description string, active boolean")]
    frames = [spark.createDataFrame(rows, schema) for rows, schema in tables]
    got = rebuild_catalog(*frames)
    cat, misses, report = rebuild(*[[r.asDict() for r in f.collect()] for f in frames])
    assert _rows(r.asDict() for r in got.replay.catalog.collect()) == _rows(cat.rows.values())
    assert sorted(tuple(r) for r in got.replay.misses.collect()) == sorted(misses)
    assert got.replay.last_id == cat.last_id
    assert {r.upload_id: (r.status, r.reason, r.total, r.updated, r.created) for r in got.report.collect()} == report


def test_rebuild_writes_no_copy_of_the_feed(spark, sf0001):
    tables = [spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("products", "uploads", "feed_rows", "product_requests")]
    assert any("feed_rows.parquet" in f for f in rebuild_catalog(*tables).replay.catalog.inputFiles())


def test_version_that_breaks_a_constraint_is_refused(spark):
    store = VersionedTable(spark, tempfile.mkdtemp(prefix="store-"), PRODUCTS)
    good = spark.createDataFrame([(1, "A", "a", None, True), (2, "B", "b", "", False)], PRODUCTS)
    store.write(good)
    for bad in ([(3, "a", "same key", None, True)], [(2, "C", "same id", None, True)], [(4, "D", None, None, True)]):
        rows = good.unionByName(spark.createDataFrame(bad, good.schema.simpleString()[7:-1].replace(":", " ")))
        with pytest.raises(ConstraintViolation):
            store.write(rows)
    assert store.latest().version == 1 and store.read().count() == 2
