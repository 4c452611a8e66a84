"""Rebuilding the catalog from its two logs: uploads and product requests.

Requests are applied in the order of their ids, but their clocks may run behind, so a
request counts as made when the latest clock up to it says.  An upload is applied before
the first request that counts as made at its arrival or later.  Both logs thus merge into
one order of writes, which hands out ids from one sequence.

That order needs only the keys of the feed.  Its texts are read at the end, for the
records that a product's final values come from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.feed import admitted_uploads, key_records, record_groups, shape_records, upload_checks, upload_status
from keyfold.operators.ids import materialize, number_rows
from keyfold.operators.imports import arrival_order, upload_writes
from keyfold.operators.replay import TEXTS, Replay, normalize_requests, replay_writes
from keyfold.operators.scans import running_max_before


@dataclass
class Rebuild:
    """The replay of both logs, and one report row for each admitted upload."""

    replay: Replay
    report: DataFrame


def rebuild_catalog(catalog: DataFrame, uploads: DataFrame, feed_rows: DataFrame, requests: DataFrame,
                    last_id: int | None = None) -> Rebuild:
    """Apply all admitted uploads and all requests to ``catalog`` in the order they arrived."""
    admitted = admitted_uploads(uploads)
    groups = materialize(record_groups(key_records(feed_rows)))
    writes = upload_writes(admitted, groups).unionByName(_request_writes(requests))
    # Written without its keys of order; the replay reads it many times.
    ordered = materialize(number_rows(writes, ["_time", "_source", "_seq", "key"], out="at")
                          .drop("_time", "_source", "_seq"))
    replay = replay_writes(catalog, ordered, last_id, fetch=lambda rows: _with_texts(rows, ordered, feed_rows))
    made = (replay.inserts.filter(F.col("upload_id").isNotNull()).groupBy("upload_id")
            .agg(F.count(F.lit(1)).alias("_made")))
    ok = F.col("status") == "SUCCESS"
    created = F.coalesce("_made", F.lit(0))
    report = (upload_status(admitted, upload_checks(groups)).join(arrival_order(uploads).select("upload_id", "seq"), "upload_id")
              .join(uploads.select("upload_id", "stored_name"), "upload_id").join(made, "upload_id", "left")
              .select("upload_id", "stored_name", "seq", "status", "reason", F.when(ok, F.col("total")).alias("total"),
                      F.when(ok, F.col("keys") - created).alias("updated"), F.when(ok, created).alias("created"),
                      "error_type", "error"))
    return Rebuild(replay, report)


def _request_writes(requests: DataFrame) -> DataFrame:
    clocks = running_max_before(requests.groupBy("request_id").agg(F.max("requested_at").alias("_clock")),
                                ["request_id"], "_clock", "_latest")
    return (normalize_requests(requests).drop("at")
            .join(clocks.select("request_id", F.greatest("_clock", "_latest").alias("_time")), "request_id")
            .withColumns({"_source": F.lit(1), "_seq": F.col("request_id"), "line_no": F.lit(None).cast("int")}))


def _with_texts(rows: DataFrame, writes: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """``rows`` with the texts of the writes at their ``at``, those of uploads from the feed itself."""
    found = materialize(rows.join(writes.select("at", "upload_id", "line_no", *TEXTS), "at"))
    records = shape_records(feed_rows).filter("three").select("upload_id", "line_no", *TEXTS)
    return (found.filter("line_no IS NULL")
            .unionByName(found.drop(*TEXTS).join(records, ["upload_id", "line_no"])))
