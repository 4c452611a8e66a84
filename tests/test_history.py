"""States of products over time, and notices of completed imports."""

import datetime
import json
import os
import tempfile

import pytest
from model import Catalog, arrival, import_upload, upload_records
from oracle import rows_of
from pyspark.sql import functions as F

from keyfold.operators import delivery as D
from keyfold.operators import history
from keyfold.operators.outbox import Outbox
from keyfold.plans import imports as P
from keyfold.plans.common import catalog_store


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_has_every_state_without_gaps(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    cat, feed = Catalog(rows_of(spark, base, "products")), rows_of(spark, base, "feed_rows")
    states = {i: [(r["sku"], r["name"], r["description"], None, None)] for i, r in cat.rows.items()}
    for upload in arrival(rows_of(spark, base, "uploads")):
        import_upload(cat, upload_records(feed, upload["upload_id"]))
        for i, r in cat.rows.items():
            now = (r["sku"], r["name"], r["description"])
            if i not in states or states[i][-1][:3] != now:
                states.setdefault(i, []).append((*now, upload["upload_id"], upload["uploaded_at"]))
    want = [(i, n + 1, *s[:3], cat.rows[i]["active"], *s[3:], all_[n + 1][4] if n + 1 < len(all_) else None)
            for i, all_ in states.items() for n, s in enumerate(all_)]
    got = P.product_history(spark, base).select("id", "version", "sku", "name", "description", "active",
                                                "upload_id", "valid_from", "valid_to")
    assert sorted(tuple(r) for r in got.collect()) == sorted(want, key=lambda r: r[:2])


class Counted(D.RecordedTransport):
    """Recorded answers, with each use noted."""

    sent = 0

    def prepare(self, requests):
        self.sent += 1
        return super().prepare(requests)


def test_notices_are_written_before_they_are_sent_and_sent_once(spark, sf0001):
    feed, hooks = (spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("feed_rows", "webhooks"))
    store, outbox = catalog_store(spark, sf0001), Outbox(spark, tempfile.mkdtemp(prefix="outbox-"))
    transport = Counted(spark.read.parquet(os.path.join(sf0001, "replies.parquet")))
    upload = P.import_then_notify(spark, sf0001).select("payload").limit(1).collect()
    ids = [r[0] for r in feed.select("upload_id").distinct().orderBy("upload_id").collect()]

    class Stopped(Exception):
        pass

    def stop(*args, **options):
        raise Stopped

    # The first successful upload; the run is stopped between writing and sending.
    send, outbox.send = outbox.send, stop
    for upload_id in ids:
        try:
            assert P.import_and_notify(store, upload_id, feed, hooks, transport, outbox) is None
        except Stopped:
            break
    outbox.send = send
    version = store.latest().version
    assert transport.sent == 0
    runs = [P.import_and_notify(store, upload_id, feed, hooks.limit(0), transport, outbox, sleep=D.no_sleep).collect()
            for _ in range(2)]
    assert transport.sent == 1 and store.latest().version == version
    assert sorted(runs[0]) == sorted(runs[1])
    assert len(runs[0]) == hooks.filter(F.col("enabled") & (F.col("event") == "import.completed")).count() > 0
    assert all(json.loads(r.payload) == {"event": "import.completed", **store.latest().summary} for r in runs[0])
    assert not upload or upload[0].payload == runs[0][0].payload


def _reads_feed(df):
    """Whether ``df`` takes its texts from the feed itself and not from a written copy."""
    return any("feed_rows.parquet" in f for f in df.inputFiles())


def test_history_writes_no_copy_of_the_feed(spark, sf0001):
    assert _reads_feed(P.product_history(spark, sf0001))


def test_lost_edits_write_no_copy_of_the_feed(spark, sf0001):
    assert _reads_feed(P.edits_lost_to_imports(spark, sf0001))


def test_lost_edits_drop_other_texts_where_the_feed_is_read(spark, sf0001):
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as if all tables were large
    try:
        lost = P.edits_lost_to_imports(spark, sf0001)
        joins = [line for line in lost._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
        assert any("BroadcastHashJoin" in j and "LeftSemi" in j for j in joins)
        rows = sorted(lost.collect())
    finally:
        spark.conf.set(name, usual)
    assert rows and rows == sorted(P.edits_lost_to_imports(spark, sf0001).collect())


def test_products_with_equal_keys_have_histories_of_their_own(spark):
    products = spark.createDataFrame([(1, "A-1", "one", None, True), (2, "a-1", "two", None, False), (3, "B", "b", None, True)],
                                     "id long, sku string, name string, description string, active boolean")
    uploads = spark.createDataFrame([(1, "f.csv", datetime.datetime(2026, 1, 1))], "upload_id long, file_name string, uploaded_at timestamp")
    feed = spark.createDataFrame([(1, 1, ["two", "a-1", None]), (1, 2, ["new", "C", None])], "upload_id long, line_no int, fields array<string>")
    got = history.product_history(products, uploads, feed).select("id", "version", "sku", "name", "active", "upload_id")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, 1, "A-1", "one", True, None), (1, 2, "a-1", "two", True, 1), (2, 1, "a-1", "two", False, None),
        (3, 1, "B", "b", True, None), (4, 1, "C", "new", True, 1)]
