"""Apply the product request log as a stream of Parquet files.

Requests are logged beside the store as they are applied.  A request whose id is in
the log is a repeat and is left out, so a replayed batch or a re-delivered request is
applied once.  A batch usually holds only ids above all earlier ones and is replayed
on the latest catalog.  If some request arrives late, the whole log is replayed from
the catalog that the stream started on, which gives the result of one pass in id
order.  Only where another job has written to the store since then, late requests are
applied to the latest catalog instead, so that the other job's work stays.

Each batch rewrites the catalog, so batches are cut by bytes and not by number of files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.replay import replay_requests
from keyfold.sources import hadoopfs
from keyfold.sources.tables import Version, VersionedTable
from keyfold.streaming.common import (ANY_AGE, BATCH, STREAM, base_version, batch_limit,
                                      committed, run_stream)

MAX_REQUEST, START = "max_request_id", "start_version"


def stream_product_requests(spark: SparkSession, source: str, schema, store: VersionedTable,
                            checkpoint: str, file_glob: str = "*.parquet",
                            files_per_batch: int | None = None, available_now: bool = True,
                            name: str = "requests"):
    """Apply request files arriving in ``source`` to the catalog in ``store``.

    A micro-batch takes up to ``files_per_batch`` files, or else as :func:`batch_limit` says.
    ``name`` tells this stream's batches from those of other streams on ``store``.
    """
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
              .option(*batch_limit(store, files_per_batch)).option("maxFileAge", ANY_AGE)
              .parquet(source))
    log = os.path.join(store.root, "_requests", name)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if committed(store, name, batch_id):
            return
        earlier = _logged(spark, log, schema, batch_id)
        fresh = batch
        if earlier is not None:
            fresh = batch.join(earlier.select("request_id"), "request_id", "left_anti").select(batch.columns)
        own = os.path.join(log, f"{BATCH}={batch_id}")
        fresh.write.mode("overwrite").parquet(own)
        fresh = spark.read.schema(schema).parquet(own)
        ids = fresh.agg(F.min("request_id").alias("low"), F.max("request_id").alias("top")).first()
        if ids["top"] is None:
            return
        base = base_version(store, name, batch_id)
        start, alone, applied = _history(store, name, base)
        if ids["low"] < applied and alone:
            base = start
            fresh = fresh.unionByName(earlier.select(fresh.columns))
        last_id = int(base.last_id or 0) if base else 0
        result = replay_requests(store.read(base) if base else spark.createDataFrame([], store.schema),
                                 fresh, last_id)
        result.misses.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(store.root, "_request_misses", f"batch={batch_id}"))
        store.write(result.catalog, last_id=result.last_id, job="request stream",
                    summary={STREAM: name, BATCH: batch_id, START: start.version if start else 0,
                             MAX_REQUEST: max(int(ids["top"]), applied)})

    return run_stream(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def _logged(spark: SparkSession, log: str, schema, batch_id: int) -> DataFrame | None:
    """Requests of the batches before ``batch_id``."""
    numbers = [int(n.partition("=")[2]) for n in hadoopfs.list_names(spark, log) if n.startswith(BATCH)]
    paths = [os.path.join(log, f"{BATCH}={n}") for n in numbers if n < batch_id]
    return spark.read.schema(schema).parquet(*paths) if paths else None


def _history(store: VersionedTable, name: str, base: Version | None) -> tuple[Version | None, bool, int]:
    """The version this stream began on, whether it alone has written since, and its largest id."""
    versions = store.versions()
    own = [v for v in versions if v.summary.get(STREAM) == name]
    if not own:
        return base, True, -(2 ** 63)
    first = own[-1].summary[START]
    alone = all(v.summary.get(STREAM) == name for v in versions if v.version > first)
    start = next((v for v in versions if v.version == first), None)
    return start, alone, own[-1].summary[MAX_REQUEST]
