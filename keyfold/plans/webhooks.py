"""Webhook jobs: subscriptions, the request log, probes and deliveries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import delivery as D
from keyfold.operators import webhooks as W
from keyfold.operators.imports import last_id_of
from keyfold.operators.lookup import lookup_by_id
from keyfold.operators.mutate import delete_by_id
from keyfold.operators.search import list_webhooks as page_webhooks
from keyfold.plans.common import table, webhook_store


def _requests(spark, base_dir, action=None):
    reqs = table(spark, base_dir, "webhook_requests")
    return reqs if action is None else reqs.filter(F.col("action") == action)


def _replay(spark, base_dir, action=None) -> W.WebhookReplay:
    hooks = table(spark, base_dir, "webhooks")
    return W.replay_webhook_requests(hooks, _requests(spark, base_dir, action),
                                     last_id_of(hooks))


def _store_result(spark, base_dir, replay: W.WebhookReplay, job: str) -> DataFrame:
    store = webhook_store(spark, base_dir)
    replay.rejections.write.mode("append").parquet(os.path.join(store.root, "_rejections"))
    store.write(replay.table, job=job)
    return store.read()


def validate_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct URL typed in a webhook request, checked and normalised."""
    return W.validate_urls(_requests(spark, base_dir))


def register_webhooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add subscriptions from create requests; rejected ones are reported."""
    return _store_result(spark, base_dir, _replay(spark, base_dir, "create"), "register")


def patch_webhooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply partial updates by id; unknown ids and bad URLs are reported."""
    return _store_result(spark, base_dir, _replay(spark, base_dir, "update"), "patch")


def apply_webhook_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the webhook request log and write the final subscriptions."""
    return _store_result(spark, base_dir, _replay(spark, base_dir), "request log")


def webhook_request_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests of the log that changed nothing, with the reason."""
    return _replay(spark, base_dir).rejections


def delete_webhooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard-delete the ids named by delete requests; report removed and missing."""
    store = webhook_store(spark, base_dir)
    remaining, result = delete_by_id(store.read(), _requests(spark, base_dir, "delete"),
                                     "webhook_id", ["url", "event"])
    store.write(remaining, last_id=store.last_id(), job="delete webhooks")
    return result


def list_webhooks(spark: SparkSession, base_dir: str, event: str = "",
                  skip: int = 0, limit: int = 100) -> DataFrame:
    """One page of subscriptions, newest first, optionally for one event."""
    return page_webhooks(table(spark, base_dir, "webhooks"), skip, limit, event)


def lookup_webhooks_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each webhook id named by a probe, resolved against the subscriptions."""
    return lookup_by_id(table(spark, base_dir, "webhooks"), table(spark, base_dir, "probes"),
                        "webhook_id", ["name", "url", "event", "enabled"])


def duplicate_webhook_subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscriptions registered more than once for the same URL and event."""
    return W.duplicate_subscriptions(table(spark, base_dir, "webhooks"))


def subscriptions_by_event(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hooks, enabled hooks and hooks with a secret per exact event."""
    return W.subscriptions_by_event(table(spark, base_dir, "webhooks"))


def resolve_probe_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each webhook test request as an error outcome or a URL and body."""
    return W.resolve_probes(table(spark, base_dir, "webhooks"), table(spark, base_dir, "probes"))


def webhook_probe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Send each test request once and report its outcome.

    Endpoints answer from the recorded ``replies`` table.
    """
    resolved = W.resolve_probes(table(spark, base_dir, "webhooks"),
                                table(spark, base_dir, "probes"))
    transport = D.RecordedTransport(table(spark, base_dir, "replies"))
    return D.probe(resolved, transport)


def webhook_deliver(spark: SparkSession, base_dir: str) -> DataFrame:
    """POST every queued delivery with retries and record the results.

    Endpoints answer from the recorded ``replies`` table; retries do not wait
    because recorded answers do not change with time.
    """
    transport = D.RecordedTransport(table(spark, base_dir, "replies"))
    return D.deliver(table(spark, base_dir, "deliveries"), transport, sleep=D.no_sleep)


def webhook_delivery_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """POST every queued delivery and record each attempt, to see how retries went."""
    transport = D.RecordedTransport(table(spark, base_dir, "replies"))
    return D.deliver_attempts(table(spark, base_dir, "deliveries"), transport, sleep=D.no_sleep)


def delivery_outcome_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint URL: how queued deliveries ended and POSTs made."""
    return D.delivery_outcome_summary(table(spark, base_dir, "deliveries"),
                                      table(spark, base_dir, "replies"))


def approx_delivery_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per endpoint URL: approximate median and 95th percentile latency."""
    return D.delivery_latency(table(spark, base_dir, "deliveries"),
                              table(spark, base_dir, "replies"))


# Equivalent SQL (DuckDB, tables as views) for the jobs with a set-based
# statement.  The request-log replays are tested against a row-by-row model.
_URL_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([A-Za-z0-9.\-]+)(:[0-9]+)?([/?#].*)?$"

VALIDATE_URLS_SQL = f"""
WITH u AS (SELECT DISTINCT url FROM webhook_requests WHERE url IS NOT NULL),
p AS (SELECT url,
        regexp_matches(url, '{_URL_RE}', 's') AND length(url) <= 2083
          AND lower(regexp_extract(url, '{_URL_RE}', 1, 's')) IN ('http', 'https') AS valid,
        lower(regexp_extract(url, '{_URL_RE}', 1, 's')) AS scheme,
        lower(regexp_extract(url, '{_URL_RE}', 2, 's')) AS host,
        regexp_extract(url, '{_URL_RE}', 3, 's') AS port,
        regexp_extract(url, '{_URL_RE}', 4, 's') AS rest
      FROM u)
SELECT url, valid,
  CASE WHEN valid THEN scheme || '://' || host ||
    CASE WHEN (scheme = 'http' AND port = ':80') OR (scheme = 'https' AND port = ':443')
         THEN '' ELSE port END ||
    CASE WHEN starts_with(rest, '/') THEN rest ELSE '/' || rest END END AS normalized
FROM p
"""

SUBSCRIPTIONS_BY_EVENT_SQL = """
SELECT event, count(*) AS hooks, count(*) FILTER (WHERE enabled) AS enabled,
       count(secret) AS with_secret
FROM webhooks GROUP BY event
"""

DUPLICATE_WEBHOOK_SUBSCRIPTIONS_SQL = """
SELECT url, event, list_sort(list(id)) AS ids, count(*) FILTER (WHERE enabled) AS enabled_count
FROM webhooks GROUP BY url, event HAVING count(*) > 1
"""

LIST_WEBHOOKS_SQL = """
SELECT id, name, url, event, enabled, secret, description FROM webhooks
ORDER BY id DESC LIMIT 100 OFFSET 0
"""

LOOKUP_WEBHOOKS_BY_ID_SQL = """
SELECT r.webhook_id, w.id IS NOT NULL AS found, w.name, w.url, w.event, w.enabled
FROM (SELECT DISTINCT webhook_id FROM probes) r LEFT JOIN webhooks w ON w.id = r.webhook_id
"""

RESOLVE_PROBE_REQUESTS_SQL = r"""
SELECT p.probe_id,
  CASE WHEN w.id IS NULL THEN 404 WHEN NOT w.enabled THEN 400 END AS outcome,
  CASE WHEN w.id IS NOT NULL AND w.enabled THEN w.url END AS url,
  CASE WHEN w.id IS NOT NULL AND w.enabled THEN
    CASE WHEN p.payload IS NULL OR regexp_matches(p.payload, '^\s*\{\s*\}\s*$')
         THEN json_object('test', true, 'event', w.event)::VARCHAR ELSE p.payload END END AS body
FROM probes p LEFT JOIN webhooks w ON w.id = p.webhook_id
"""

DELETE_WEBHOOKS_SQL = """
SELECT r.webhook_id, w.id IS NOT NULL AS deleted, w.url, w.event
FROM (SELECT DISTINCT webhook_id FROM webhook_requests
      WHERE action = 'delete' AND webhook_id IS NOT NULL) r
LEFT JOIN webhooks w ON w.id = r.webhook_id
"""

WEBHOOK_DELIVERY_ATTEMPTS_SQL = """
SELECT d.delivery_id, n::INTEGER AS attempt, r.status_code,
       CASE WHEN r.url IS NULL THEN 'unreachable' WHEN r.status_code IS NULL THEN r.error END AS error,
       r.latency_ms
FROM deliveries d CROSS JOIN range(1, 5) t(n)
LEFT JOIN (SELECT url, min(attempt) AS last FROM replies
           WHERE status_code IS NOT NULL AND attempt BETWEEN 1 AND 4 GROUP BY url) e ON e.url = d.url
LEFT JOIN replies r ON r.url = d.url AND r.attempt = n
WHERE n <= coalesce(e.last, 4)
"""

DELIVERY_OUTCOME_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT url, attempt, status_code FROM replies WHERE attempt BETWEEN 1 AND 4),
o AS (SELECT url, min(attempt) FILTER (WHERE status_code IS NOT NULL) AS ok_attempt
      FROM r GROUP BY url),
f AS (SELECT o.url, coalesce(o.ok_attempt, 4) AS attempts, r.status_code
      FROM o LEFT JOIN r ON r.url = o.url AND r.attempt = coalesce(o.ok_attempt, 4)),
d AS (SELECT url, count(*) AS n FROM deliveries GROUP BY url)
SELECT d.url, d.n AS deliveries,
  CASE WHEN f.status_code BETWEEN 200 AND 299 THEN d.n ELSE 0 END AS ok,
  CASE WHEN f.status_code BETWEEN 400 AND 499 THEN d.n ELSE 0 END AS client_error,
  CASE WHEN f.status_code BETWEEN 500 AND 599 THEN d.n ELSE 0 END AS server_error,
  CASE WHEN f.status_code IS NULL THEN d.n ELSE 0 END AS failed,
  CASE WHEN f.status_code IS NOT NULL AND NOT (f.status_code BETWEEN 200 AND 299)
        AND NOT (f.status_code BETWEEN 400 AND 599) THEN d.n ELSE 0 END AS other,
  d.n * coalesce(f.attempts, 4) AS attempts
FROM d LEFT JOIN f ON f.url = d.url
"""
