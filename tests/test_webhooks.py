"""Webhook jobs against the row-by-row model and hand-made cases."""

import os

import pytest

from oracle import rows_of
from model import replay_webhooks, url_normal
from keyfold.plans import webhooks as P
from keyfold.operators import delivery as D
from keyfold.operators import webhooks as W


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _model(spark, base, action=None):
    hooks = rows_of(spark, base, "webhooks")
    reqs = rows_of(spark, base, "webhook_requests")
    if action:
        reqs = [r for r in reqs if r["action"] == action]
    return replay_webhooks(hooks, reqs)


def _rows(df):
    return sorted(tuple(r) for r in df.select("id", "name", "url", "event", "enabled",
                                               "secret", "description").collect())


def _model_rows(rows):
    return sorted(tuple(r[c] for c in ("id", "name", "url", "event", "enabled", "secret",
                                        "description")) for r in rows.values())


@pytest.mark.parametrize("action,job", [(None, "apply_webhook_requests"),
                                        ("create", "register_webhooks"),
                                        ("update", "patch_webhooks")])
def test_webhook_logs(spark, base, action, job):
    rows, _ = _model(spark, base, action)
    assert _rows(getattr(P, job)(spark, base)) == _model_rows(rows)


def test_rejections(spark, base):
    _, rej = _model(spark, base)
    got = sorted(tuple(r) for r in P.webhook_request_rejections(spark, base).collect())
    assert got == sorted(rej)


def test_validate_urls(spark, base):
    got = {r.url: (r.valid, r.normalized) for r in P.validate_urls(spark, base).collect()}
    for url, (valid, normal) in got.items():
        assert normal == url_normal(url)
        assert valid == (normal is not None)
        if valid:
            assert url_normal(normal) == normal


def test_url_cases(spark):
    # Made-up URLs as a client might type them.
    df = spark.createDataFrame([("HTTP://Example.com:80",), ("ftp://a.b/c",), ("example.com",),
                                ("https:///x",), ("",), ("https://A.b:443?q=1#F",),
                                ("http://h:8080/P",)], "url string")
    got = {r.url: r.normalized for r in W.validate_urls(df).collect()}
    assert got == {"HTTP://Example.com:80": "http://example.com/", "ftp://a.b/c": None,
                   "example.com": None, "https:///x": None, "": None,
                   "https://A.b:443?q=1#F": "https://a.b/?q=1#F",
                   "http://h:8080/P": "http://h:8080/P"}


def test_deliver_with_fake_sender(spark):
    # The endpoints, replies and errors are made up for the test; no socket opens.
    calls = []

    class Flaky:
        def prepare(self, df):
            return df

        def sender(self):
            def send(row, attempt):
                if row["url"] == "https://down.test/":
                    return D.Reply(None, None, "ConnectionError: refused", 0.01)
                if row["url"] == "https://late.test/" and attempt < 3:
                    return D.Reply(None, None, "Timeout", 0.01)
                return D.Reply(500 if row["url"] == "https://err.test/" else 200, "x" * 600, None, 0.01)
            return send

    reqs = spark.createDataFrame(
        [(1, "https://down.test/", "{}"), (2, "https://late.test/", "{}"),
         (3, "https://err.test/", "{}")], "delivery_id long, url string, payload string")
    got = {r.delivery_id: r for r in D.deliver(reqs, Flaky(), sleep=calls.append).collect()}
    assert (got[1].attempts, got[1].status_code, got[1].error) == (4, None, "ConnectionError: refused")
    assert (got[2].attempts, got[2].status_code, len(got[2].text)) == (3, 200, 500)
    assert (got[3].attempts, got[3].status_code, got[3].error) == (1, 500, None)


def _recorded(spark, base):
    deliveries = rows_of(spark, base, "deliveries")
    replies = {(r["url"], r["attempt"]): r for r in rows_of(spark, base, "replies")}
    out = {}
    for d in deliveries:
        for k in range(1, 5):
            rep = replies.get((d["url"], k))
            status = rep["status_code"] if rep else None
            if status is not None or k == 4:
                break
        body = rep["body"] if rep else None
        err = None if status is not None else (rep["error"] if rep else "unreachable")
        out[d["delivery_id"]] = (k, status, body[:500] if body is not None else None, err,
                                 d["url"], rep["latency_ms"] if rep else None)
    return out


def test_webhook_deliver_recorded(spark, base):
    want = _recorded(spark, base)
    got = {r.delivery_id: (r.attempts, r.status_code, r.text, r.error)
           for r in P.webhook_deliver(spark, base).collect()}
    assert got == {k: v[:4] for k, v in want.items()}


def test_delivery_outcome_summary(spark, base):
    want = {}
    for k, (att, status, _, _, url, _) in _recorded(spark, base).items():
        w = want.setdefault(url, [0, 0, 0, 0, 0, 0, 0])
        w[0] += 1
        if status is None:
            w[4] += 1
        elif 200 <= status <= 299:
            w[1] += 1
        elif 400 <= status <= 499:
            w[2] += 1
        elif 500 <= status <= 599:
            w[3] += 1
        else:
            w[5] += 1
        w[6] += att
    got = {r.url: list(r)[1:] for r in P.delivery_outcome_summary(spark, base).collect()}
    assert got == want


def test_probe(spark, base):
    hooks = {r["id"]: r for r in rows_of(spark, base, "webhooks")}
    replies = {(r["url"], r["attempt"]): r for r in rows_of(spark, base, "replies")}
    want = {}
    for p in rows_of(spark, base, "probes"):
        h = hooks.get(p["webhook_id"])
        if h is None:
            want[p["probe_id"]] = (404, None)
        elif not h["enabled"]:
            want[p["probe_id"]] = (400, None)
        else:
            rep = replies.get((h["url"], 1))
            if rep is None or rep["status_code"] is None:
                want[p["probe_id"]] = (502, None)
            else:
                want[p["probe_id"]] = (rep["status_code"], (rep["body"] or "")[:200])
    got = {r.probe_id: (r.outcome, r.text) for r in P.webhook_probe(spark, base).collect()}
    assert got == want
