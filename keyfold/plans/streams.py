"""Streaming jobs over the project tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators.delivery import RecordedTransport
from keyfold.plans.common import catalog_store, table
from keyfold.session import work_path
from keyfold.sources import hadoopfs
from keyfold.streaming import deliveries as SD
from keyfold.streaming import requests as SR


def stream_source(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str]:
    """The folder to stream table ``name`` from, and the glob of its files there.

    A file stream reads folders only, so a table kept as one file is streamed from the
    folder that holds it.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    if hadoopfs.is_file(spark, path):
        return os.path.split(path)
    return path, "*.parquet"


def stream_product_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply ``product_requests`` as a stream; return the final catalog."""
    store = catalog_store(spark, base_dir)
    schema = table(spark, base_dir, "product_requests").schema
    source, files = stream_source(spark, base_dir, "product_requests")
    SR.stream_product_requests(spark, source, schema, store, file_glob=files,
                               checkpoint=work_path(spark, "requests-checkpoint"))
    return store.read()


def stream_webhook_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliver ``deliveries`` as a stream against the recorded replies."""
    schema = table(spark, base_dir, "deliveries").schema
    results = work_path(spark, "delivery-results")
    source, files = stream_source(spark, base_dir, "deliveries")
    SD.stream_webhook_deliveries(
        spark, source, schema,
        RecordedTransport(table(spark, base_dir, "replies")),
        results, checkpoint=work_path(spark, "deliveries-checkpoint"), file_glob=files)
    return SD.delivery_results(spark, results).select(
        "delivery_id", "attempts", "status_code", "text", "error")


