"""Webhook subscriptions: URL checks, the request log, probes and reports.

Webhook requests name rows only by id, and whether a create is accepted
depends only on its own fields, so the whole log resolves without a
sequential pass: accepted creates are numbered after the last id in request
order, each id lives from its create (or from the start) to its first
delete after that, and an update applies when its request falls inside
that lifetime.  Values are the latest non-NULL write per column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions import normalize_url, url_is_valid
from keyfold.operators.ids import number_rows
from keyfold.schemas import WEBHOOK_COLUMNS

MISSING_EVENT = "missing_event"
INVALID_URL = "invalid_url"
NOT_FOUND = "not_found"

_VALUE_COLUMNS = ["name", "url", "event", "enabled", "secret", "description"]


def validate_urls(df: DataFrame, column: str = "url") -> DataFrame:
    """Distinct non-NULL URLs with ``valid`` and their ``normalized`` form."""
    urls = df.select(F.col(column).alias("url")).filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", url_is_valid("url").alias("valid"),
                       normalize_url("url").alias("normalized"))


@dataclass
class WebhookReplay:
    table: DataFrame       # WEBHOOK_COLUMNS
    rejections: DataFrame  # request_id, action, webhook_id, reason
    created: DataFrame     # request_id, id of each accepted create


def replay_webhook_requests(webhooks: DataFrame, requests: DataFrame,
                            last_id: int) -> WebhookReplay:
    """Apply webhook creates, updates and deletes in ``request_id`` order."""
    reqs = requests.dropDuplicates(["request_id"])
    act = F.col("action")
    bad_url = F.col("url").isNotNull() & ~url_is_valid("url")
    reason = (
        F.when((act == "create") & F.col("event").isNull(), F.lit(MISSING_EVENT))
        .when((act == "create") & (F.col("url").isNull() | bad_url), F.lit(INVALID_URL))
        .when((act == "update") & bad_url, F.lit(INVALID_URL))
    )
    reqs = reqs.withColumn("reason", reason).withColumn("url", normalize_url("url"))

    creates = number_rows(reqs.filter((act == "create") & F.col("reason").isNull()),
                          ["request_id"], out="rank")
    born = creates.select(
        (F.lit(int(last_id)) + F.col("rank")).alias("id"),
        F.col("request_id").alias("birth"),
        "name", "url", "event",
        F.coalesce("enabled", F.lit(True)).alias("enabled"), "secret", "description")
    start = webhooks.select(*WEBHOOK_COLUMNS).withColumn("birth", F.lit(None).cast("long"))
    rows = start.unionByName(born)
    lives = rows.select("id", "birth")

    by_id = reqs.filter(act.isin("update", "delete") & F.col("reason").isNull())
    known = by_id.join(
        lives.select(F.col("id").alias("webhook_id"), "birth", F.lit(True).alias("_exists")),
        "webhook_id", "left")
    after_birth = F.col("birth").isNull() | (F.col("birth") < F.col("request_id"))
    known = known.withColumn(
        "_alive_from", F.coalesce(F.col("_exists"), F.lit(False)) & after_birth)
    deaths = (known.filter((act == "delete") & F.col("_alive_from"))
              .groupBy("webhook_id").agg(F.min("request_id").alias("death")))
    judged = known.join(deaths, "webhook_id", "left").withColumn(
        "applies",
        F.col("_alive_from") & (
            F.when(act == "delete", F.col("request_id") == F.col("death"))
            .otherwise(F.col("death").isNull() | (F.col("request_id") < F.col("death")))))
    updates = judged.filter((act == "update") & F.col("applies"))

    def latest(c):
        return F.max(F.when(F.col(c).isNotNull(), F.struct("request_id", c)))[c]

    patch = updates.groupBy(F.col("webhook_id").alias("id")).agg(
        *[latest(c).alias(f"p_{c}") for c in _VALUE_COLUMNS])
    dead = deaths.select(F.col("webhook_id").alias("id"))
    final = (rows.join(dead, "id", "left_anti").join(patch, "id", "left")
             .select("id", *[F.coalesce(f"p_{c}", c).alias(c) for c in _VALUE_COLUMNS]))

    rejected = reqs.filter(F.col("reason").isNotNull()).select(
        "request_id", "action", "webhook_id", "reason")
    missed = judged.filter(~F.coalesce(F.col("applies"), F.lit(False))).select(
        "request_id", "action", "webhook_id", F.lit(NOT_FOUND).alias("reason"))
    return WebhookReplay(final, rejected.unionByName(missed),
                         born.select(F.col("birth").alias("request_id"), "id"))


def duplicate_subscriptions(webhooks: DataFrame) -> DataFrame:
    """Groups of rows with the same exact url and event, more than one row each."""
    return (webhooks.groupBy("url", "event")
            .agg(F.sort_array(F.collect_list("id")).alias("ids"),
                 F.count_if(F.col("enabled")).alias("enabled_count"),
                 F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1).drop("n"))


def subscriptions_by_event(webhooks: DataFrame) -> DataFrame:
    """Per exact event: hooks, enabled hooks and hooks carrying a secret."""
    return webhooks.groupBy("event").agg(
        F.count(F.lit(1)).alias("hooks"),
        F.count_if(F.col("enabled")).alias("enabled"),
        F.count_if(F.col("secret").isNotNull()).alias("with_secret"))


_EMPTY_OBJECT = r"^\s*\{\s*\}\s*$"


def resolve_probes(webhooks: DataFrame, probes: DataFrame) -> DataFrame:
    """Each probe becomes 404 (unknown hook), 400 (disabled) or a URL and body.

    A NULL or empty-object payload is replaced by
    ``{"test": true, "event": <the hook's event>}``.
    """
    hooks = webhooks.select(F.col("id").alias("webhook_id"), "url", "event", "enabled",
                            F.lit(True).alias("_known"))
    j = probes.join(hooks, "webhook_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    outcome = (F.when(~known, F.lit(404)).when(~F.col("enabled"), F.lit(400))
               .otherwise(F.lit(None).cast("int")))
    default = F.to_json(F.struct(F.lit(True).alias("test"), F.col("event").alias("event")))
    empty = F.col("payload").isNull() | F.col("payload").rlike(_EMPTY_OBJECT)
    body = F.when(empty, default).otherwise(F.col("payload"))
    ok = outcome.isNull()
    return j.select("probe_id", outcome.alias("outcome"),
                    F.when(ok, F.col("url")).alias("url"),
                    F.when(ok, body).alias("body"))
