"""Deliver queued webhook POSTs from a stream of Parquet files.

Each micro-batch sends its deliveries with retries and writes the results
under its batch id, leaving out deliveries that an earlier batch already
delivered.  A replayed batch may send again after a crash (delivery is at
least once) but overwrites its own results, so there is exactly one result
row per delivery.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException
from pyspark.sql.window import Window

from keyfold.operators.delivery import deliver, no_sleep
from keyfold.streaming.common import ANY_AGE, BATCH, run_stream


def stream_webhook_deliveries(spark: SparkSession, source: str, schema, transport,
                              results: str, checkpoint: str, file_glob: str = "*.parquet",
                              files_per_batch: int = 10, sleep=no_sleep,
                              available_now: bool = True):
    """Send every delivery arriving in ``source``; results go to ``results``."""
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", ANY_AGE).parquet(source))

    def apply(batch: DataFrame, batch_id: int) -> None:
        todo = batch.dropDuplicates(["delivery_id"])
        earlier = _earlier_results(spark, results, batch_id)
        if earlier is not None:
            todo = todo.join(earlier.select("delivery_id"), "delivery_id", "left_anti")
        sent = deliver(todo, transport, sleep=sleep).withColumn(BATCH, F.lit(batch_id))
        sent.write.mode("overwrite").parquet(os.path.join(results, f"{BATCH}={batch_id}"))

    return run_stream(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def _earlier_results(spark, results: str, batch_id: int):
    try:
        done = spark.read.parquet(results)
    except AnalysisException:
        return None
    return done.filter(F.col(BATCH) < batch_id)


def delivery_results(spark: SparkSession, results: str) -> DataFrame:
    """One result row per delivery, from the earliest batch that sent it."""
    done = spark.read.parquet(results)
    first = Window.partitionBy("delivery_id").orderBy(BATCH)
    return (done.withColumn("_n", F.row_number().over(first)).filter("_n = 1")
            .drop("_n", BATCH))
