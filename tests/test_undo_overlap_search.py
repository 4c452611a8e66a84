"""Undoing an upload, overlaps of uploads and searches for many terms, against plain models."""

import datetime
import os
import random
import tempfile

import pytest
from model import Catalog, arrival, import_upload, upload_records
from oracle import rows_of, spark_rows
from pyspark.sql import functions as F

from keyfold.functions.text import like_contains_pattern
from keyfold.operators import overlaps, search, textindex
from keyfold.operators.imports import arrival_order, run_imports
from keyfold.operators.undo import largest_import, undo_upload
from keyfold.plans import imports
from keyfold.plans.common import catalog_store
from keyfold.schemas import PRODUCT_COLUMNS


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_undo_keeps_what_other_uploads_wrote(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    feed, cat = rows_of(spark, base, "feed_rows"), Catalog(rows_of(spark, base, "products"))

    def state():
        return {i: (r["sku"], r["name"], r["description"], r["active"]) for i, r in cat.rows.items()}

    states, applied = [state()], []
    for upload in arrival(rows_of(spark, base, "uploads")):
        records = upload_records(feed, upload["upload_id"])
        status, _, total, _, _ = import_upload(cat, records)
        states.append(state())
        good = status == "SUCCESS"
        applied.append((upload["upload_id"], total if good else -1, {f[1].lower() for _, f in records if f} if good else set()))
    wanted = max(applied, key=lambda a: (a[1], -a[0]))[0]
    for undone in (None, applied[0][0], applied[-1][0]):
        at = [a[0] for a in applied].index(wanted if undone is None else undone)
        later = set().union(*[a[2] for a in applied[at + 1:]])
        want = {}
        for i, row in states[-1].items():
            if row[0].lower() in applied[at][2] - later:
                if i not in states[at]:
                    continue
                row = states[at][i]
            want[i] = row
        got = {r.id: (r.sku, r.name, r.description, r.active) for r in imports.undo_upload(spark, base, undone).collect()}
        assert got == want


def test_best_overlap_of_random_uploads(spark):
    # Made-up uploads in random order of arrival; all hold both of two common keys.
    rng = random.Random(3)
    start = datetime.datetime(2026, 1, 1)
    for common, spread in ((["hot", "warm"], 400), (["hot"], 60), ([], 15)):
        held = {u: {*common, *(f"k{int(rng.random() ** 2 * spread)}" for _ in range(rng.randint(0, 12)))} for u in range(1, 61)}
        times = {u: start + datetime.timedelta(hours=rng.randint(0, 40)) for u in held}
        uploads = spark.createDataFrame([(u, "f.csv", times[u]) for u in held], "upload_id long, file_name string, uploaded_at timestamp")
        rows = spark.createDataFrame([(u, i, ["n", k, None]) for u, keys in held.items() for i, k in enumerate(sorted(keys), 1)],
                                     "upload_id long, line_no int, fields array<string>")
        want = {}
        for u in held:
            shared = [(len(held[u] & held[v]), -v) for v in held if (times[v], v) < (times[u], u)]
            if shared and max(shared)[0]:
                want[u] = (len(held[u]), -max(shared)[1], max(shared)[0])
        got = {r.upload_id: (r["keys"], r.earlier_id, r.shared) for r in overlaps.upload_overlaps(uploads, rows).collect()}
        assert got == want


def test_terms_with_wildcards_find_what_a_single_search_finds(spark):
    # Made-up products and terms, some of wildcards, backslashes or one letter only.
    texts = ["Steel Lamp", "steel_lamp 50%", "back\\slash", "İstanbul ÉTUI", "a", "", "Long description of a steel lamp", "𝄞 clef"]
    products = spark.createDataFrame([(i, t, texts[-i - 1], None if i % 2 else t * 3) for i, t in enumerate(texts)],
                                     "id long, sku string, name string, description string")
    terms = ["steel lamp", "STEEL%lamp", "l_mp", "%", "_", "\\%", "\\_lamp", "k\\\\s", "\\s\\t\\e\\e\\l", "slash\\", "étui", "i", "𝄞",
             "nothing like it", "lamp%steel", "%%", "p 50\\%", "İ"]
    got = {(r.term, r.id) for r in textindex.search_terms(products, spark.createDataFrame([(t,) for t in terms], "term string")).collect()}
    want = set()
    for t in terms:
        hit = " OR ".join(f"coalesce({c} ILIKE :p, false)" for c in ("sku", "name", "description"))
        want |= {(t, r.id) for r in spark.sql(f"SELECT id FROM {{rows}} WHERE {hit}", args={"p": like_contains_pattern(t)}, rows=products).collect()}
    assert got == want


def test_unwanted_pieces_are_dropped_before_the_index_is_moved(spark):
    products = spark.range(2000).select("id", F.concat(F.lit("lamp "), F.sha2(F.col("id").cast("string"), 256)).alias("name"))
    index = textindex.piece_index(products, [8], ["name"])
    wanted = index.filter("id = 7").select("piece").distinct()
    kept = textindex.likely_pieces(index, wanted)
    assert kept.join(wanted, "piece", "left_semi").count() == index.join(wanted, "piece", "left_semi").count()
    assert kept.count() < index.count() / 20
    assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()


def test_stored_index_follows_the_table(spark, sf001):
    store = catalog_store(spark, sf001)
    index = textindex.SearchIndex(store, tempfile.mkdtemp(prefix="index-"))
    terms = ["steel", "STEEL%lamp", "a_ber", "%", "wo", "", "no such text", "changed"]
    for _ in range(2):
        for term in terms:
            want = search.search_text(store.read(), term)
            assert spark_rows(index.search(term)) == spark_rows(want.select(*PRODUCT_COLUMNS))
        # The next version renames some rows and drops others.
        rows = store.read().filter("id % 7 <> 0")
        store.write(rows.withColumn("name", F.expr("if(id % 5 = 0, 'Changed ' || id, name)")))
    first, second = (spark.read.parquet(p).select("id").distinct().count() for p in sorted(index._written()))
    assert 0 < second < first / 3


def test_late_pages_match_a_full_sort(spark):
    # Made-up ids: negative, repeated, missing, and crowded within a wide range.
    ids = [-5, -5, None, None, 2 ** 40, 2 ** 40 + 1] + [10_000 + i // 2 for i in range(300)] + [i * 10 ** 6 for i in range(50)]
    df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(3)
    ordered = sorted((i for i in ids if i is not None), reverse=True) + [None, None]
    for skip, limit in [(0, 5), (3, 20), (40, 7), (200, 100), (349, 4), (350, 10), (354, 9), (356, 3), (900, 5), (0, 1000), (10, 0)]:
        got = [r.id for r in search.newest_first(df, skip, limit, sorted_rows=2).collect()]
        assert got == ordered[skip:skip + limit], (skip, limit)
    empty = df.limit(0)
    assert search.newest_first(empty, 50, 5, sorted_rows=2).collect() == []


def test_overlaps_do_not_depend_on_how_uploads_are_cut_into_blocks(spark, sf001):
    tables = [spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("uploads", "feed_rows")]
    whole = sorted(overlaps.upload_overlaps(*tables).collect())
    assert whole and sorted(overlaps.upload_overlaps(*tables, block_keys=1500).collect()) == whole


def test_undo_writes_no_copy_of_the_feed(spark, sf0001):
    products, uploads, feed = [spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")) for t in ("products", "uploads", "feed_rows")]
    run = run_imports(products, arrival_order(uploads), feed)
    undone = undo_upload(products, run.catalog, run.records, largest_import(run.report))
    assert any("feed_rows.parquet" in f for f in undone.inputFiles())
