"""Telling subscribers about an event once, whatever stops the job in between.

The messages of an event are written to the outbox before any is sent, and the results
after all are sent.  A job that starts again finds what is already there: it neither
builds other messages for the event nor sends those with results.  Only a job that
stops while sending sends some messages twice; delivery is at least once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators.delivery import deliver
from keyfold.sources import hadoopfs


class Outbox:
    """Messages and results by event, in folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _complete(self, event: str, part: str) -> str | None:
        path = os.path.join(self.root, event, part)
        return path if hadoopfs.exists(self.spark, os.path.join(path, "_SUCCESS")) else None

    def _keep(self, event: str, part: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(self.root, event, part)
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def post(self, event: str, messages: DataFrame) -> DataFrame:
        """Keep the messages of ``event`` (webhook_id, url, payload), unless it has some already."""
        path = self._complete(event, "messages")
        return self.spark.read.parquet(path) if path else self._keep(event, "messages", messages)

    def send(self, event: str, transport, **options) -> DataFrame:
        """Send the messages of ``event`` that were not sent yet; return all with their results."""
        path = self._complete(event, "results")
        if path:
            return self.spark.read.parquet(path)
        messages = self.spark.read.parquet(os.path.join(self.root, event, "messages"))
        sent = deliver(messages, transport, key="webhook_id", **options)
        return self._keep(event, "results", messages.join(sent, "webhook_id").select(
            "webhook_id", "url", "payload", "attempts", "status_code", "error"))
