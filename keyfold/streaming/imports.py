"""Import CSV uploads as they land in a folder.

Files are taken in modification-time order.  Every file is its own
all-or-nothing import, applied to the catalog left by the files before it;
a micro-batch of several files runs them as one sequential import run with the
same result.  Each micro-batch rewrites the catalog, so batches are cut by bytes and
not by number of files: many small files waiting in the folder cost one rewrite.  Files
not named ``.csv`` are skipped.  A failing file is reported and the stream
goes on.

The stream keeps a ledger with one row per file: its place in the order of all
files, its counts, or why it failed.  File streams leave out files without a byte,
which import as empty uploads; these are found by listing the folder, and enter the
ledger in their place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.files import CSV_GLOB
from keyfold.operators.ids import materialize, number_rows
from keyfold.operators.imports import run_imports
from keyfold.sources import csvfeed
from keyfold.sources.ledger import ImportLedger
from keyfold.sources.tables import VersionedTable
from keyfold.streaming.common import ANY_AGE, BATCH, STREAM, base_version, batch_limit, committed, run_stream

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_import(spark: SparkSession, landing: str, store: VersionedTable,
                  checkpoint: str, files_per_batch: int | None = None,
                  available_now: bool = True, name: str = "imports"):
    """Merge every CSV file landing in ``landing`` into ``store``.

    A micro-batch takes up to ``files_per_batch`` files, or else as :func:`batch_limit` says.
    ``name`` tells this stream's batches from those of other streams on ``store``.
    Outcomes go to the store's :class:`ImportLedger`; see :func:`import_reports`.
    """
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", CSV_GLOB).option(*batch_limit(store, files_per_batch)).option("maxFileAge", ANY_AGE)
             .load(landing))
    ledger = ImportLedger(store)

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Parsed once and written, so that no file's bytes are read again.
        parsed = materialize(csvfeed.parse_uploads(batch))
        earlier = ledger.rows([r for r in ledger.runs() if r.startswith(f"{name}-") and r < _run(name, batch_id)])
        # Written too, as every other use would list all files again.
        arrived = materialize(batch.select("path", F.unix_millis("modificationTime").alias("mtime_ms")))
        order = number_rows(arrived.unionByName(_empty_files(spark, landing, arrived, earlier)),
                            ["mtime_ms", "path"], out="upload_id")
        feed = csvfeed.as_feed_rows(parsed, order.select("path", "upload_id"))
        base = base_version(store, name, batch_id)
        current = store.read(base)
        last_id = int(base.last_id or 0) if base else 0
        run = run_imports(current, order.select("upload_id", F.col("upload_id").alias("seq")), feed, last_id=last_id)
        report = materialize(_file_report(run.report, order, parsed, earlier.count()))
        if not committed(store, name, batch_id):
            ok = report.filter(F.col("status") == "SUCCESS").limit(1).count()
            if ok:
                new_last = run.last_id.first()["last_id"]
                store.write(run.catalog, last_id=new_last, job="stream import",
                            summary={STREAM: name, BATCH: batch_id})
        ledger.record(report, _run(name, batch_id))

    return run_stream(files.writeStream.foreachBatch(apply), checkpoint, available_now)


def _run(name: str, batch_id: int) -> str:
    return f"{name}-{batch_id:012d}"


def _empty_files(spark: SparkSession, landing: str, arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    """Zero-byte files that come before the next file still waiting, and are not in the ledger."""
    known = earlier.select("stored_name")
    listed = csvfeed.list_folder(spark, landing).withColumn("stored_name", _file_name())
    left = materialize(listed.join(known, "stored_name", "left_anti").join(arrived.select("path"), "path", "left_anti"))
    key = F.struct("mtime_ms", "path")
    waiting = left.filter("length > 0").agg(F.min(key).alias("next")).first()["next"]
    empty = left.filter("length = 0")
    if waiting is not None:
        empty = empty.filter(key < F.struct(F.lit(waiting["mtime_ms"]).alias("mtime_ms"), F.lit(waiting["path"]).alias("path")))
    return empty.select("path", "mtime_ms")


def _file_name():
    return F.element_at(F.split("path", "/"), -1)


def _file_report(report: DataFrame, order: DataFrame, parsed: DataFrame, before: int) -> DataFrame:
    """``report`` by file, numbered after the ``before`` files of earlier batches.

    A file that is not readable as CSV keeps that as its reason.
    """
    unreadable = (parsed.filter((F.col("line_no") == 0) & F.col("status").isin(csvfeed.INVALID_UTF8, csvfeed.UNCLOSED_QUOTE))
                  .select("path", F.col("status").alias("_fault")))
    broken = F.col("_fault").isNotNull()
    return (report.join(order.select("upload_id", "path"), "upload_id").join(unreadable, "path", "left")
            .withColumns({
                "stored_name": _file_name(),
                "upload_id": F.lit(None).cast("long"),
                "seq": F.col("seq") + F.lit(before),
                "reason": F.coalesce("_fault", "reason"),
                "error_type": F.when(broken, F.lit("UnreadableFile")).otherwise(F.col("error_type")),
                "error": F.when(F.col("_fault") == csvfeed.INVALID_UTF8, F.lit("the file is not valid UTF-8"))
                .when(broken, F.lit("a quoted field is never closed")).otherwise(F.col("error"))}))


def import_reports(store: VersionedTable, name: str = "imports") -> DataFrame:
    """One row per file that the stream ``name`` imported into ``store``."""
    ledger = ImportLedger(store)
    return ledger.rows([r for r in ledger.runs() if r.startswith(f"{name}-")])
