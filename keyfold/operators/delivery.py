"""Delivering webhook POSTs from the executors, with retries.

``deliver`` sends each request row through a transport: up to ``retries``
more attempts after a transport failure (no status code), none after any
status code, 4xx and 5xx included.  Results are rows, never exceptions: the
status of the last attempt, the first 500 characters of its reply, the last
error when no status came back, the attempts made and the seconds taken.

Rows are spread over ``partitions`` tasks; each task sends one request at a
time, so the partition count caps concurrent sends.  The result is
checkpointed once, so later actions read it instead of sending again.  A
task retried after a lost executor may send some requests twice: delivery
is at least once, which webhook receivers must tolerate.

Two transports are provided.  ``HttpTransport`` POSTs JSON with the standard
library.  ``RecordedTransport`` answers from a table of recorded replies
(``url, attempt, status_code, body, error, latency_ms``), so a run is
repeatable; each URL's few recorded answers are attached to its requests by
a join before sending.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from typing import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.ids import materialize

DEFAULT_TIMEOUT_S = 10
DEFAULT_RETRIES = 3
DELIVERY_TEXT_CHARS = 500
PROBE_TEXT_CHARS = 200
UNREACHABLE = "unreachable"


@dataclass
class Reply:
    status_code: int | None
    body: str | None
    error: str | None
    seconds: float | None  # until the answer or failure; None if nothing was reached


class HttpTransport:
    """POST over HTTP(S) with ``urllib``; request exceptions become errors."""

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests

    def sender(self) -> Callable[[dict, int], Reply]:
        def send(row: dict, attempt: int) -> Reply:
            if not row["url"].lower().startswith(("http://", "https://")):
                return Reply(None, None, "ValueError: only http and https URLs are sent to", 0.0)
            headers = {"Content-Type": "application/json"}
            headers.update(dict(row.get("headers") or {}))
            req = urllib.request.Request(row["url"], data=row["payload"].encode("utf-8"),
                                         headers=headers, method="POST")
            start = time.monotonic()
            try:
                with urllib.request.urlopen(req, timeout=row.get("timeout_s") or DEFAULT_TIMEOUT_S) as r:
                    body = r.read().decode("utf-8", "replace")
                    return Reply(r.status, body, None, time.monotonic() - start)
            except urllib.error.HTTPError as e:
                body = e.read().decode("utf-8", "replace")
                return Reply(e.code, body, None, time.monotonic() - start)
            except Exception as e:  # any request exception is a failed attempt
                return Reply(None, None, f"{type(e).__name__}: {e}", time.monotonic() - start)
        return send


class RecordedTransport:
    """Answer attempt ``k`` to a URL with the recorded reply for ``(url, k)``.

    A URL without recorded replies fails every attempt as unreachable.
    """

    def __init__(self, replies: DataFrame, max_attempts: int = DEFAULT_RETRIES + 1):
        self.replies = replies
        self.max_attempts = max_attempts

    def answers(self) -> DataFrame:
        """One row per URL with its recorded answers, at most one per attempt.

        Only attempts a delivery can reach are kept, so each URL's list holds
        at most ``max_attempts`` answers.
        """
        r = (self.replies.filter(F.col("attempt").between(1, self.max_attempts))
             .dropDuplicates(["url", "attempt"]))
        return r.groupBy(F.col("url").alias("_reply_url")).agg(
            F.sort_array(F.collect_list(F.struct(
                "attempt", "status_code", "body", "error", "latency_ms"))).alias("_answers"))

    def prepare(self, requests: DataFrame) -> DataFrame:
        # Written once; the planner broadcasts it only when its files are
        # below the broadcast threshold, else the join shuffles (AQE splits
        # the few hot URLs that receive most deliveries).
        answers = materialize(self.answers())
        return (requests.join(answers, requests["url"] == answers["_reply_url"], "left")
                .drop("_reply_url"))

    def sender(self) -> Callable[[dict, int], Reply]:
        def send(row: dict, attempt: int) -> Reply:
            for a in row.get("_answers") or []:
                if a["attempt"] == attempt:
                    return Reply(a["status_code"], a["body"], a["error"],
                                 (a["latency_ms"] or 0) / 1000.0)
            return Reply(None, None, UNREACHABLE, None)
        return send


def _attempts(send, row: dict, retries: int, backoff_s: float, sleep):
    """Send ``row`` until a status code comes back or the retries are used up.

    Yields each attempt's number, its reply and the pause after it.
    """
    for attempt in range(1, retries + 2):
        reply = send(row, attempt)
        last = reply.status_code is not None or attempt > retries
        pause = 0.0 if last else backoff_s * (2 ** (attempt - 1))
        yield attempt, reply, pause
        if last:
            return
        sleep(pause)


def _attempt_loop(send, retries: int, backoff_s: float, sleep):
    def run(batches):
        for batch in batches:
            sent = [(row["_key"], attempt, reply.status_code, reply.error if reply.status_code is None else None,
                     None if reply.seconds is None else round(reply.seconds * 1000))
                    for row in batch.to_pylist()
                    for attempt, reply, _ in _attempts(send, row, retries, backoff_s, sleep)]
            columns = zip(*sent) if sent else [()] * len(_ATTEMPT_ARROW)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, _ATTEMPT_ARROW)], schema=_ATTEMPT_ARROW)
    return run


_ATTEMPT_ARROW = pa.schema([("key", pa.int64()), ("attempt", pa.int32()), ("status_code", pa.int32()),
                            ("error", pa.string()), ("latency_ms", pa.int32())])


def _retry_loop(send, retries: int, backoff_s: float, sleep, text_chars: int):
    def run(batches):
        for batch in batches:
            rows = batch.to_pylist()
            out = {"key": [], "attempts": [], "status_code": [], "text": [],
                   "error": [], "elapsed": []}
            for row in rows:
                elapsed = 0.0
                for attempts, reply, pause in _attempts(send, row, retries, backoff_s, sleep):
                    elapsed += (reply.seconds or 0.0) + pause
                ok = reply.status_code is not None
                out["key"].append(row["_key"])
                out["attempts"].append(attempts)
                out["status_code"].append(reply.status_code)
                out["text"].append(reply.body[:text_chars] if reply.body is not None else None)
                out["error"].append(None if ok else reply.error)
                out["elapsed"].append(elapsed)
            yield pa.RecordBatch.from_pydict(out, schema=_RESULT_ARROW)
    return run


_RESULT_ARROW = pa.schema([("key", pa.int64()), ("attempts", pa.int32()),
                           ("status_code", pa.int32()), ("text", pa.string()),
                           ("error", pa.string()), ("elapsed", pa.float64())])
_RESULT_SPARK = ("key long, attempts int, status_code int, text string, "
                 "error string, elapsed double")


def deliver(requests: DataFrame, transport, key: str = "delivery_id",
            retries: int = DEFAULT_RETRIES, backoff_s: float = 1.0,
            sleep: Callable[[float], None] = time.sleep, partitions: int | None = None,
            text_chars: int = DELIVERY_TEXT_CHARS) -> DataFrame:
    """POST each row's ``payload`` to its ``url``; one result row per ``key``.

    Columns: key (renamed to ``key``'s name), attempts, status_code, text,
    error, elapsed.  ``headers`` (map) and ``timeout_s`` are used when
    present.  Credentials such as a webhook secret are never read.
    """
    loop = _retry_loop(transport.sender(), retries, backoff_s, sleep, text_chars)
    return _send(requests, transport, key, loop, _RESULT_SPARK, partitions)


def deliver_attempts(requests: DataFrame, transport, key: str = "delivery_id",
                     retries: int = DEFAULT_RETRIES, backoff_s: float = 1.0,
                     sleep: Callable[[float], None] = time.sleep, partitions: int | None = None) -> DataFrame:
    """POST as :func:`deliver` does, and keep every attempt, not only the last.

    Columns: key, attempt (from 1), status_code, error (NULL beside a status code),
    latency_ms (NULL where nothing was reached).  Only the last attempt of a delivery can
    have a status code.
    """
    loop = _attempt_loop(transport.sender(), retries, backoff_s, sleep)
    return _send(requests, transport, key, loop, "key long, attempt int, status_code int, error string, latency_ms int",
                 partitions)


def _send(requests: DataFrame, transport, key: str, loop, schema: str, partitions: int | None) -> DataFrame:
    """Run ``loop`` over all requests once and keep what it returns."""
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(key).cast("long").alias("_key"), "url", "payload"]
    for optional in ("headers", "timeout_s"):
        if optional in requests.columns:
            cols.append(optional)
    prepared = transport.prepare(requests.select(*cols))
    return materialize(prepared.repartition(n, "_key").mapInArrow(loop, schema)).withColumnRenamed("key", key)


def no_sleep(_seconds: float) -> None:
    """A sleep that returns at once, for transports that replay recordings."""


def recorded_outcomes(replies: DataFrame, retries: int = DEFAULT_RETRIES) -> DataFrame:
    """Per URL with recorded replies: how any delivery to it ends.

    A URL's answers are the same for every delivery, so its outcome is
    computed once: the first attempt with a status code ends it, else all
    ``retries + 1`` attempts fail.  Columns: url, attempts, status_code,
    latency_ms (of the final attempt), body, error.
    """
    r = replies.dropDuplicates(["url", "attempt"]).filter(
        F.col("attempt").between(1, retries + 1))
    answer = F.struct("attempt", "status_code", "latency_ms", "body", "error")
    per_url = r.groupBy("url").agg(
        F.min(F.when(F.col("status_code").isNotNull(), answer)).alias("ok"),
        F.max(F.when(F.col("attempt") == retries + 1, answer)).alias("last"))
    final = F.coalesce(F.col("ok"), F.col("last"))
    return per_url.select(
        "url",
        F.coalesce(F.col("ok.attempt"), F.lit(retries + 1)).cast("int").alias("attempts"),
        final["status_code"].alias("status_code"),
        final["latency_ms"].alias("latency_ms"),
        final["body"].alias("body"),
        F.when(final["status_code"].isNull(),
               F.coalesce(final["error"], F.lit(UNREACHABLE))).alias("error"),
        final.isNotNull().alias("answered"))


def delivery_outcome_summary(deliveries: DataFrame, replies: DataFrame,
                             retries: int = DEFAULT_RETRIES) -> DataFrame:
    """Per delivery URL: deliveries and how they ended, plus POSTs made."""
    per_url = deliveries.groupBy("url").agg(F.count(F.lit(1)).alias("deliveries"))
    out = recorded_outcomes(replies, retries)
    j = per_url.join(out, "url", "left")
    s = F.col("status_code")
    n = F.col("deliveries")

    def when(cond):
        return F.when(cond, n).otherwise(F.lit(0)).cast("bigint")

    return j.select(
        "url", "deliveries",
        when(s.between(200, 299)).alias("ok"),
        when(s.between(400, 499)).alias("client_error"),
        when(s.between(500, 599)).alias("server_error"),
        when(s.isNull()).alias("failed"),
        when(s.isNotNull() & ~s.between(200, 299) & ~s.between(400, 599)).alias("other"),
        (n * F.coalesce(F.col("attempts"), F.lit(retries + 1))).cast("bigint").alias("attempts"),
    )


def delivery_latency(deliveries: DataFrame, replies: DataFrame,
                     retries: int = DEFAULT_RETRIES, accuracy: int = 10_000) -> DataFrame:
    """Per URL with replies: deliveries and approximate p50 / p95 final-attempt latency.

    ``percentile_approx`` keeps a bounded sketch per URL and merges sketches
    across tasks, so a hot URL is summarised without gathering its rows.
    """
    out = recorded_outcomes(replies, retries).filter("answered").select("url", "latency_ms")
    lat = deliveries.select("url").join(out, "url")
    return lat.groupBy("url").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.percentile_approx("latency_ms", 0.5, accuracy).cast("int").alias("p50_ms"),
        F.percentile_approx("latency_ms", 0.95, accuracy).cast("int").alias("p95_ms"),
    )


def probe(resolved: DataFrame, transport, sleep=no_sleep) -> DataFrame:
    """Send each resolved probe once, without retry, as the test endpoint does.

    ``resolved`` comes from ``resolve_probes``.  Rows with an outcome already
    (404, 400) send nothing.  A status code is the outcome, with the first
    200 characters of the reply ('' when it has none); no status is 502.
    """
    to_send = resolved.filter(F.col("outcome").isNull()).select(
        "probe_id", "url", F.col("body").alias("payload"))
    sent = deliver(to_send, transport, key="probe_id", retries=0, sleep=sleep,
                   text_chars=PROBE_TEXT_CHARS)
    answered = sent.select(
        "probe_id",
        F.coalesce(F.col("status_code"), F.lit(502)).alias("outcome"),
        F.when(F.col("status_code").isNotNull(), F.coalesce(F.col("text"), F.lit("")))
        .alias("text"),
        "elapsed")
    refused = resolved.filter(F.col("outcome").isNotNull()).select(
        "probe_id", "outcome", F.lit(None).cast("string").alias("text"),
        F.lit(0.0).alias("elapsed"))
    return answered.unionByName(refused)

