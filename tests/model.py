"""Row-by-row models of the catalog and webhook rules, used as test oracles.

They apply one request or one upload at a time with plain dictionaries,
which is how the rules are stated, so the set-based Spark jobs can be
checked against them.
"""

from __future__ import annotations

import re

EDGE_WS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + \
    "    　﻿"


def trim(s):
    return None if s is None else s.strip(EDGE_WS)


def blank(s):
    return s is None or s == ""


class Catalog:
    def __init__(self, rows, last_id=None):
        self.rows = {r["id"]: dict(r) for r in rows}
        self.last_id = last_id if last_id is not None else max(self.rows, default=0)

    def by_key(self, key):
        for r in self.rows.values():
            if r["sku"].lower() == key:
                return r
        return None

    def key_index(self):
        return {r["sku"].lower(): r for r in self.rows.values()}

    def insert(self, sku, name, description):
        self.last_id += 1
        self.rows[self.last_id] = dict(id=self.last_id, sku=sku, name=name,
                                       description=description, active=True)
        return self.last_id


def upload_records(feed_rows, upload_id):
    recs = {}
    for r in feed_rows:
        if r["upload_id"] == upload_id:
            recs[r["line_no"]] = r["fields"]
    return [(ln, recs[ln]) for ln in sorted(recs)]


def import_upload(cat: Catalog, records):
    """Apply one upload; returns (status, reason, total, updated, created)."""
    nonblank = [(ln, f) for ln, f in records if len(f) > 0]
    if any(len(f) != 3 for _, f in nonblank):
        return "FAILURE", "field_count", None, None, None
    if any(f[1] is None for _, f in nonblank):
        return "FAILURE", "null_sku", None, None, None
    winners = {}
    for ln, f in nonblank:
        winners.setdefault(f[1].lower(), (ln, f))
    if any(f[0] is None for _, f in winners.values()):
        return "FAILURE", "null_name", None, None, None
    idx = cat.key_index()
    updated = 0
    new = []
    for key, (ln, f) in winners.items():
        row = idx.get(key)
        if row is not None:
            row["sku"], row["name"], row["description"] = f[1], f[0], f[2]
            updated += 1
        else:
            new.append((key, f))
    for key, f in sorted(new, key=lambda kv: kv[0]):
        cat.insert(f[1], f[0], f[2])
    return "SUCCESS", None, len(nonblank), updated, len(new)


def is_csv(name):
    return name is not None and name.lower().endswith(".csv")


def arrival(uploads):
    adm = [u for u in uploads if is_csv(u["file_name"])]
    return sorted(adm, key=lambda u: (u["uploaded_at"], u["upload_id"]))


_URL = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([A-Za-z0-9.\-]+)(:[0-9]+)?([/?#].*)?\Z", re.S)


def url_normal(url):
    if url is None or len(url) > 2083:
        return None
    m = _URL.match(url)
    if not m:
        return None
    scheme, host, port, rest = m.group(1).lower(), m.group(2).lower(), m.group(3) or "", m.group(4) or ""
    if scheme not in ("http", "https"):
        return None
    if (scheme, port) in (("http", ":80"), ("https", ":443")):
        port = ""
    if not rest.startswith("/"):
        rest = "/" + rest
    return f"{scheme}://{host}{port}{rest}"


def rebuild(products, uploads, feed_rows, requests):
    """Apply uploads and requests in the order they arrived; returns (catalog, misses, report)."""
    cat, report, waiting = Catalog(products), {}, arrival(uploads)

    def import_until(time):
        while waiting and (time is None or waiting[0]["uploaded_at"] <= time):
            upload = waiting.pop(0)["upload_id"]
            report[upload] = import_upload(cat, upload_records(feed_rows, upload))

    latest = None

    def before(request):
        nonlocal latest
        latest = request["requested_at"] if latest is None else max(latest, request["requested_at"])
        import_until(latest)

    _, misses = replay_products(products, requests, cat, before)
    import_until(None)
    return cat, misses, report


def replay_products(products, requests, cat=None, before=lambda request: None):
    """Apply the product request log; returns (catalog, misses)."""
    cat = cat or Catalog(products)
    reqs = {}
    for r in requests:
        reqs.setdefault(r["request_id"], r)
    misses = []
    for rid in sorted(reqs):
        r = reqs[rid]
        before(r)
        act = r["action"]
        if act == "create":
            if r["sku"] is None or r["name"] is None:
                misses.append((rid, act, r["product_id"], "rejected"))
                continue
            row = cat.by_key(r["sku"].lower())
            if row:
                row["name"], row["description"] = r["name"], r["description"]
            else:
                cat.insert(r["sku"], r["name"], r["description"])
        elif act == "save":
            sku, name, desc = trim(r["sku"]), trim(r["name"]), trim(r["description"])
            pid = r["product_id"]
            if blank(name) or (pid is None and blank(sku)):
                misses.append((rid, act, pid, "rejected"))
                continue
            if pid is not None:
                row = cat.rows.get(pid)
                if row is None:
                    misses.append((rid, act, pid, "not_found"))
                    continue
                row["name"] = name
                if desc is not None:
                    row["description"] = desc
                if r["active"] is not None:
                    row["active"] = r["active"]
            else:
                row = cat.by_key(sku.lower())
                if row:
                    row["name"], row["description"] = name, desc
                else:
                    cat.insert(sku, name, desc)
        elif act in ("update", "toggle"):
            row = cat.rows.get(r["product_id"])
            if row is None:
                misses.append((rid, act, r["product_id"], "not_found"))
                continue
            if act == "update":
                if r["name"] is not None:
                    row["name"] = r["name"]
                if r["description"] is not None:
                    row["description"] = r["description"]
            if r["active"] is not None:
                row["active"] = r["active"]
        elif act == "delete":
            if cat.rows.pop(r["product_id"], None) is None:
                misses.append((rid, act, r["product_id"], "not_found"))
    return cat, misses


WEBHOOK_FIELDS = ["name", "url", "event", "enabled", "secret", "description"]


def replay_webhooks(webhooks, requests):
    """Apply the webhook request log; returns (rows by id, rejections)."""
    rows = {w["id"]: dict(w) for w in webhooks}
    last_id = max(rows, default=0)
    rejections = []
    for r in sorted(requests, key=lambda r: r["request_id"]):
        rid, act, wid = r["request_id"], r["action"], r["webhook_id"]
        if act == "create":
            if r["event"] is None:
                rejections.append((rid, act, wid, "missing_event"))
                continue
            url = url_normal(r["url"])
            if url is None:
                rejections.append((rid, act, wid, "invalid_url"))
                continue
            last_id += 1
            rows[last_id] = dict(id=last_id, name=r["name"], url=url, event=r["event"],
                                 enabled=True if r["enabled"] is None else r["enabled"],
                                 secret=r["secret"], description=r["description"])
        elif act == "update":
            if r["url"] is not None and url_normal(r["url"]) is None:
                rejections.append((rid, act, wid, "invalid_url"))
                continue
            row = rows.get(wid)
            if row is None:
                rejections.append((rid, act, wid, "not_found"))
                continue
            for f in WEBHOOK_FIELDS:
                if r[f] is not None:
                    row[f] = url_normal(r[f]) if f == "url" else r[f]
        elif act == "delete":
            if rows.pop(wid, None) is None:
                rejections.append((rid, act, wid, "not_found"))
    return rows, rejections
