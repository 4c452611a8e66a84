"""Approximate jobs stay within their stated error of exact answers."""

import math
import os
from collections import Counter, defaultdict

import pytest

from oracle import rows_of
from keyfold.plans import feeds, webhooks


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _key_records(spark, base):
    recs = {}
    for r in rows_of(spark, base, "feed_rows"):
        recs[(r["upload_id"], r["line_no"])] = r["fields"]
    return [(u, f[1].lower()) for (u, _), f in recs.items() if len(f) == 3 and f[1] is not None]


def test_heavy_hitters_within_error(spark, base):
    recs = _key_records(spark, base)
    n = len(recs)
    exact = Counter(k for _, k in recs)
    s, err = 0.01, 0.001
    got = {r.key: r.est for r in feeds.approx_top_feed_keys(spark, base, s).collect()}
    for key, count in exact.items():
        if count > s * n:
            assert key in got
        if count < (s - err) * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= err * n


def test_distinct_keys_within_five_percent(spark, base):
    recs = _key_records(spark, base)
    per = defaultdict(set)
    for u, k in recs:
        per[u].add(k)
        per[None].add(k)
    got = {r.upload_id: r.approx_keys for r in feeds.approx_distinct_feed_keys(spark, base).collect()}
    assert set(got) == set(per)
    for u, keys in per.items():
        assert abs(got[u] - len(keys)) <= 0.05 * len(keys)


def test_latency_percentiles_within_rank_tolerance(spark, base):
    replies = {(r["url"], r["attempt"]): r for r in rows_of(spark, base, "replies")}
    lat = defaultdict(list)
    for d in rows_of(spark, base, "deliveries"):
        url = d["url"]
        if not any(u == url for u, _ in replies):
            continue
        final = None
        for k in range(1, 5):
            final = replies.get((url, k))
            if final is not None and final["status_code"] is not None:
                break
        if final is not None:
            lat[url].append(final["latency_ms"])
    got = {r.url: (r.deliveries, r.p50_ms, r.p95_ms)
           for r in webhooks.approx_delivery_latency(spark, base).collect()}
    assert set(got) == set(lat)
    for url, values in lat.items():
        values.sort()
        n = len(values)
        assert got[url][0] == n
        for q, est in ((0.5, got[url][1]), (0.95, got[url][2])):
            rank = math.ceil(q * n)
            tol = math.floor(0.01 * n)
            lo, hi = values[max(rank - 1 - tol, 0)], values[min(rank - 1 + tol, n - 1)]
            assert lo <= est <= hi
