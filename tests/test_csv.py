"""The CSV upload reader and a worked merge, on files written by the test."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from keyfold.operators import imports as imp
from keyfold.schemas import PRODUCTS
from keyfold.sources import csvfeed


def _folder(files):
    root = tempfile.mkdtemp(prefix="uploads-")
    for name, data in files.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    return root


def _records(spark, folder):
    parsed = csvfeed.read_uploads(spark, folder)
    return parsed, {(os.path.basename(r.path), r.line_no): (r.name, r.sku, r.description)
                    for r in csvfeed.scan_csv(parsed).collect()}


def test_quoting_nulls_and_blank_lines(spark):
    # A made-up upload file.
    data = (b'sku,name,description\n'          # header names are ignored: by position
            b'"a, ""b""",k1,\n'
            b'"multi\nline",k2,""\n'
            b'\n'
            b'  padded ,k3, x \n')
    parsed, recs = _records(spark, _folder({"a.csv": data}))
    assert recs == {("a.csv", 1): ('a, "b"', "k1", None),
                    ("a.csv", 2): ("multi\nline", "k2", ""),
                    ("a.csv", 4): ("  padded ", "k3", " x ")}


def test_file_admission_and_failures(spark):
    folder = _folder({
        "good.CSV": b"name,sku,description\nn,k,d\n",
        "skip.txt": b"name,sku,description\nn,k,d\n",
        "wide.csv": b"name,sku,description\nn,k,d\nn,k,d,extra\n",
        "bytes.csv": b"name,sku,description\nn,\xff,d\n",
        "open.csv": b'name,sku,description\n"never closed,k,d\n',
        "empty.csv": b"",
    })
    outcomes = {os.path.basename(r.path): (r.status, r.records)
                for r in csvfeed.file_outcomes(csvfeed.read_uploads(spark, folder),
                                               csvfeed.list_folder(spark, folder)).collect()}
    assert outcomes == {"good.CSV": ("ok", 1), "wide.csv": ("field_count", 2),
                        "bytes.csv": ("invalid_utf8", 0), "open.csv": ("unclosed_quote", 0),
                        "empty.csv": ("ok", 0)}


def test_missing_folder_is_an_error(spark):
    with pytest.raises(AnalysisException):
        csvfeed.list_uploads(spark, "/nonexistent/landing/folder").collect()
    with pytest.raises(FileNotFoundError):
        csvfeed.list_folder(spark, "/nonexistent/landing/folder")


def test_worked_merge(spark):
    # Catalog rows and upload records below are made up for the test.
    before = spark.createDataFrame(
        [(1, "AB-1", "Anvil", "heavy", False), (2, "CD-2", "Clamp", "steel", True),
         (3, "EF-3", "Easel", None, True)], PRODUCTS)
    data = (b'name,sku,description\n'
            b'Anvil XL,ab-1,\n'
            b'Zip tie,ZZ-9,"black, 20 cm"\n'
            b'Anvil XXL,Ab-1,loses\n'
            b'Gauge,gg-7,""\n'
            b',zz-9,loses so its NULL name is harmless\n')
    folder = _folder({"feed.csv": data})
    parsed = csvfeed.read_uploads(spark, folder)
    ids = parsed.select("path").distinct().withColumn("upload_id", F.lit(1).cast("long"))
    feed = csvfeed.as_feed_rows(parsed, ids)
    run = imp.run_imports(before, imp.single_upload_order(spark, 1), feed, last_id=5)
    assert sorted(tuple(r) for r in run.catalog.collect()) == [
        (1, "ab-1", "Anvil XL", None, False), (2, "CD-2", "Clamp", "steel", True),
        (3, "EF-3", "Easel", None, True), (6, "gg-7", "Gauge", "", True),
        (7, "ZZ-9", "Zip tie", "black, 20 cm", True)]
    r = run.report.first()
    assert (r.status, r.total, r.updated, r.created) == ("SUCCESS", 5, 1, 2)
    progress = imp.import_progress(run.report.withColumnRenamed("seq", "_s")).first()
    assert (progress.after_update, progress.final) == (20, 60)


def test_failed_upload_changes_nothing(spark):
    before = spark.createDataFrame([(1, "AB-1", "Anvil", "heavy", False)], PRODUCTS)
    folder = _folder({"bad.csv": b"name,sku,description\na,,d\n"})
    parsed = csvfeed.read_uploads(spark, folder)
    ids = parsed.select("path").distinct().withColumn("upload_id", F.lit(7).cast("long"))
    run = imp.run_imports(before, imp.single_upload_order(spark, 7),
                          csvfeed.as_feed_rows(parsed, ids), last_id=1)
    assert [tuple(r) for r in run.catalog.collect()] == [(1, "AB-1", "Anvil", "heavy", False)]
    r = run.report.first()
    assert (r.status, r.reason, r.total) == ("FAILURE", "null_sku", None)
