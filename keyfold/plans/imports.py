"""Import jobs: merging uploads into the catalog and reporting on it."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import imports as imp
from keyfold.operators import history, undo
from keyfold.operators.delivery import RecordedTransport, no_sleep
from keyfold.operators.feed import FeedView, admitted_uploads, upload_status
from keyfold.operators.outbox import Outbox
from keyfold.operators.search import list_products
from keyfold.plans.common import catalog_store, first_upload_id, table
from keyfold.session import work_path
from keyfold.sources.ledger import ImportLedger
from keyfold.sources.tables import VersionedTable


IMPORT_COMPLETED = "import.completed"


def merge_into_store(store: VersionedTable, order: DataFrame, feed_rows: DataFrame,
                     job: str) -> imp.ImportRun:
    """Run the imports of ``order`` against the store's latest version.

    The next catalog is written as a new version only when some upload
    succeeded; the report rows are appended to the audit table either way.
    """
    current = store.read()
    run = imp.run_imports(current, order, feed_rows, last_id=store.last_id())
    report = run.report
    counts = report.agg(
        F.count_if(F.col("status") == "SUCCESS").alias("ok"),
        F.coalesce(F.sum("created"), F.lit(0)).alias("created"),
        F.coalesce(F.sum("updated"), F.lit(0)).alias("updated"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
    ).first()
    if counts["ok"]:
        new_last = run.last_id.first()["last_id"]
        store.write(run.catalog, last_id=new_last, job=job,
                    summary={"created": int(counts["created"]),
                             "updated": int(counts["updated"]),
                             "total": int(counts["total"])})
    ImportLedger(store).record(report)  # after the catalog, so that it never runs ahead
    return run


def import_merge(spark: SparkSession, base_dir: str, upload_id: int | None = None) -> DataFrame:
    """Merge one admitted upload into the catalog, all or nothing.

    The next catalog is written as a new version; a failed upload keeps the
    current version and records its reason in the audit table.
    """
    if upload_id is None:
        upload_id = first_upload_id(spark, base_dir)
    uploads = table(spark, base_dir, "uploads")
    feed_rows = table(spark, base_dir, "feed_rows").filter(F.col("upload_id") == upload_id)
    order = imp.arrival_order(uploads.filter(F.col("upload_id") == upload_id))
    store = catalog_store(spark, base_dir)
    merge_into_store(store, order, feed_rows, job=f"import {upload_id}")
    return store.read()


def import_then_list(spark: SparkSession, base_dir: str, upload_id: int | None = None,
                     term: str = "steel", page: int = 1, per_page: int = 20) -> DataFrame:
    """Merge one upload, write the catalog, then list the newest active matches."""
    if upload_id is None:
        upload_id = first_upload_id(spark, base_dir)
    feed_rows = table(spark, base_dir, "feed_rows").filter(F.col("upload_id") == upload_id)
    store = catalog_store(spark, base_dir)
    merge_into_store(store, imp.single_upload_order(spark, upload_id), feed_rows,
                     job=f"import {upload_id}")
    return list_products(store.read(), page=page, per_page=per_page,
                         search=term, active=True)


def import_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every admitted upload in arrival order; return the final catalog."""
    store = catalog_store(spark, base_dir)
    order = imp.arrival_order(table(spark, base_dir, "uploads"))
    merge_into_store(store, order, table(spark, base_dir, "feed_rows"), job="import run")
    return store.read()


def undo_upload(spark: SparkSession, base_dir: str, upload_id: int | None = None) -> DataFrame:
    """Import all uploads, then take one back; by default the largest that succeeded.

    The result is a new version of the catalog that keeps the last id, so that the ids
    of removed products are not used again.
    """
    store = catalog_store(spark, base_dir)
    before = store.read()
    run = merge_into_store(store, imp.arrival_order(table(spark, base_dir, "uploads")),
                           table(spark, base_dir, "feed_rows"), job="import run")
    if upload_id is None:
        upload_id = undo.largest_import(run.report)
    if upload_id is not None:
        store.write(undo.undo_upload(before, store.read(), run.records, upload_id), last_id=store.last_id(),
                    job=f"undo {upload_id}")
    return store.read()


def import_and_notify(store: VersionedTable, upload_id: int, feed_rows: DataFrame, webhooks: DataFrame,
                      transport, outbox: Outbox, **options) -> DataFrame | None:
    """Import one upload, then tell every enabled webhook that listens for completed imports.

    The merged catalog is written first, then the messages, then they are sent; a run
    that was stopped can be repeated and goes on where it was.  Returns one row per
    message with its result, or None if the import failed.
    """
    job = f"import {upload_id}"
    done = next((v for v in store.newest_first() if v.job == job), None)
    if done is None:
        merge_into_store(store, imp.single_upload_order(store.spark, upload_id),
                         feed_rows.filter(F.col("upload_id") == upload_id), job=job)
        done = store.latest()
        if done is None or done.job != job:
            return None
    counts = {"event": IMPORT_COMPLETED, **{c: done.summary[c] for c in ("created", "updated", "total")}}
    listening = webhooks.filter(F.col("enabled") & (F.col("event") == IMPORT_COMPLETED))
    event = f"import-{upload_id}"
    outbox.post(event, listening.select(F.col("id").alias("webhook_id"), "url", F.lit(json.dumps(counts)).alias("payload")))
    return outbox.send(event, transport, **options)


def import_then_notify(spark: SparkSession, base_dir: str, upload_id: int | None = None) -> DataFrame:
    """Import one upload and return what each notified webhook answered.

    By default the upload with the smallest id that does not fail.
    """
    feed_rows = table(spark, base_dir, "feed_rows")
    if upload_id is None:
        status = upload_status(admitted_uploads(table(spark, base_dir, "uploads")), FeedView(feed_rows).checks)
        upload_id = status.filter("status = 'SUCCESS'").agg(F.min("upload_id")).first()[0]
    results = None if upload_id is None else import_and_notify(
        catalog_store(spark, base_dir), upload_id, feed_rows, table(spark, base_dir, "webhooks"),
        RecordedTransport(table(spark, base_dir, "replies")), Outbox(spark, work_path(spark, "outbox")), sleep=no_sleep)
    if results is None:
        return spark.createDataFrame([], "webhook_id long, url string, payload string, attempts int, status_code int, error string")
    return results


def product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of every product during the run of all imports."""
    return history.product_history(*[table(spark, base_dir, t) for t in ("products", "uploads", "feed_rows")])


def edits_lost_to_imports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose latest manual edit was overwritten by a later import."""
    return history.edits_lost_to_imports(
        *[table(spark, base_dir, t) for t in ("products", "uploads", "feed_rows", "product_requests")])


def _run(spark: SparkSession, base_dir: str) -> imp.ImportRun:
    products = table(spark, base_dir, "products")
    order = imp.arrival_order(table(spark, base_dir, "uploads"))
    return imp.run_imports(products, order, table(spark, base_dir, "feed_rows"))


def import_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit row per admitted upload of the sequential run."""
    store = catalog_store(spark, base_dir)
    order = imp.arrival_order(table(spark, base_dir, "uploads"))
    merge_into_store(store, order, table(spark, base_dir, "feed_rows"), job="import run")
    return ImportLedger(store).rows().select(
        "upload_id", "seq", "status", "reason", "total", "updated", "created")


def product_update_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog id touched by the run: creating upload, updates, last upload."""
    run = _run(spark, base_dir)
    return run.keys.select("id", "created_by", "updates", "last_upload")


def catalog_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows created by the run, and rows whose sku, name or description changed."""
    keys = _run(spark, base_dir).keys
    cols = ["description", "name", "sku"]  # sorted by name
    changed = F.filter(
        F.array(*[F.when(~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}")), F.lit(c))
                  for c in cols]),
        lambda x: x.isNotNull())
    out = keys.select(
        "id",
        F.when(F.col("is_new"), F.lit("created")).otherwise(F.lit("updated")).alias("change"),
        F.when(F.col("is_new"), F.array().cast("array<string>"))
        .otherwise(changed).alias("changed_columns"),
    )
    return out.filter((F.col("change") == "created") | (F.size("changed_columns") > 0))


def import_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts each admitted upload would report imported alone into products."""
    alone = imp.imports_alone(table(spark, base_dir, "products"),
                              table(spark, base_dir, "uploads"),
                              table(spark, base_dir, "feed_rows"))
    return alone.select("upload_id", "status", "total", "updated", "created")


def import_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Progress percentages of each successful import, imported alone."""
    alone = imp.imports_alone(table(spark, base_dir, "products"),
                              table(spark, base_dir, "uploads"),
                              table(spark, base_dir, "feed_rows"))
    return imp.import_progress(alone)


def _one_upload(spark: SparkSession, base_dir: str, upload_id: int | None) -> FeedView:
    if upload_id is None:
        upload_id = first_upload_id(spark, base_dir)
    return imp.upload_winners(table(spark, base_dir, "feed_rows"), upload_id)


def dedupe_feed_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winning record per upload and case-insensitive key, with group size."""
    return FeedView(table(spark, base_dir, "feed_rows")).winners


def update_matched(spark: SparkSession, base_dir: str, upload_id: int | None = None) -> DataFrame:
    """Catalog rows rewritten from one upload's winners, flagged when matched."""
    feed = _one_upload(spark, base_dir, upload_id)
    return imp.update_matched(table(spark, base_dir, "products"), feed.winners)


def select_new(spark: SparkSession, base_dir: str, upload_id: int | None = None) -> DataFrame:
    """One upload's winners whose key is absent from the catalog."""
    feed = _one_upload(spark, base_dir, upload_id)
    return imp.select_new(table(spark, base_dir, "products"), feed.winners)


def insert_new_products(spark: SparkSession, base_dir: str,
                        upload_id: int | None = None) -> DataFrame:
    """One upload's new keys as active rows numbered after the last id."""
    products = table(spark, base_dir, "products")
    feed = _one_upload(spark, base_dir, upload_id)
    return imp.insert_new_products(products, feed.winners, imp.last_id_of(products))


def import_preview(spark: SparkSession, base_dir: str, upload_id: int | None = None) -> DataFrame:
    """Dry run of one upload: per key, update or create with old and new values."""
    products = table(spark, base_dir, "products")
    feed = _one_upload(spark, base_dir, upload_id)
    return imp.import_preview(products, feed.winners, imp.last_id_of(products))


def reset_and_import(spark: SparkSession, base_dir: str, upload_id: int | None = None) -> DataFrame:
    """Empty the catalog, keeping its last id, then import one upload."""
    from keyfold.operators.mutate import delete_all

    if upload_id is None:
        upload_id = first_upload_id(spark, base_dir)
    store = catalog_store(spark, base_dir)
    emptied, outcome = delete_all(store.read(), store.last_id())
    counts = outcome.first()
    store.write(emptied, last_id=counts["next_id"] - 1, job="delete all",
                summary={"deleted": int(counts["deleted"])})
    feed_rows = table(spark, base_dir, "feed_rows").filter(F.col("upload_id") == upload_id)
    merge_into_store(store, imp.single_upload_order(spark, upload_id), feed_rows,
                     job=f"import {upload_id}")
    return store.read()


# Equivalent SQL (DuckDB, tables as views) for the single-upload jobs with the
# default upload (the smallest upload id with records) and the per-upload
# summaries.  The sequential run has no SQL form; it is tested against a
# row-by-row model instead.
_U = "(SELECT min(upload_id) FROM feed_rows)"
_RECORDS = """(SELECT upload_id, line_no, any_value(fields) AS fields
               FROM feed_rows GROUP BY upload_id, line_no)"""
_THREE = f"""(SELECT upload_id, line_no, fields[1] AS name, fields[2] AS sku,
                     fields[3] AS description, lower(fields[2]) AS key
              FROM {_RECORDS} WHERE len(fields) = 3)"""
_WINNERS = f"""(SELECT upload_id, key, line_no, name, sku, description, n FROM (
                  SELECT *, row_number() OVER (PARTITION BY upload_id, key ORDER BY line_no) AS rn,
                         count(*) OVER (PARTITION BY upload_id, key) AS n
                  FROM {_THREE}) WHERE rn = 1)"""
_WU = f"(SELECT * FROM {_WINNERS} WHERE upload_id = {_U})"
_LAST_ID = "(SELECT coalesce(max(id), 0) FROM products)"
_STATUS = f"""(SELECT r.upload_id,
     count(*) FILTER (WHERE len(fields) > 0) AS total,
     bool_or(len(fields) NOT IN (0, 3)) AS bad_width,
     bool_or(len(fields) = 3 AND fields[2] IS NULL) AS null_sku,
     coalesce((SELECT bool_or(w.name IS NULL) FROM {_WINNERS} w
               WHERE w.upload_id = r.upload_id), false) AS null_name
   FROM {_RECORDS} r GROUP BY r.upload_id)"""

DEDUPE_FEED_BY_KEY_SQL = f"SELECT * FROM {_WINNERS}"

SELECT_NEW_SQL = f"""
SELECT key, line_no, name, sku, description FROM {_WU} w
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE lower(p.sku) = w.key)
"""

UPDATE_MATCHED_SQL = f"""
SELECT p.id,
       CASE WHEN w.key IS NOT NULL THEN w.sku ELSE p.sku END AS sku,
       CASE WHEN w.key IS NOT NULL THEN w.name ELSE p.name END AS name,
       CASE WHEN w.key IS NOT NULL THEN w.description ELSE p.description END AS description,
       p.active, w.key IS NOT NULL AS matched
FROM products p LEFT JOIN {_WU} w ON lower(p.sku) = w.key
"""

INSERT_NEW_PRODUCTS_SQL = f"""
SELECT {_LAST_ID} + row_number() OVER (ORDER BY key) AS id, sku, name, description,
       true AS active
FROM {_WU} w
WHERE key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE lower(p.sku) = w.key)
"""

IMPORT_PREVIEW_SQL = f"""
WITH j AS (
  SELECT w.key, p.id AS old_id, p.sku AS old_sku, p.name AS old_name,
         p.description AS old_description, w.sku AS new_sku, w.name AS new_name,
         w.description AS new_description
  FROM {_WU} w LEFT JOIN products p ON lower(p.sku) = w.key WHERE w.key IS NOT NULL)
SELECT key, CASE WHEN old_id IS NULL THEN 'create' ELSE 'update' END AS action,
       coalesce(old_id, {_LAST_ID} + row_number() OVER (
         PARTITION BY old_id IS NULL ORDER BY key)) AS id,
       old_sku, old_name, old_description, new_sku, new_name, new_description,
       CASE WHEN old_id IS NULL THEN true ELSE
         new_sku IS DISTINCT FROM old_sku OR new_name IS DISTINCT FROM old_name
         OR new_description IS DISTINCT FROM old_description END AS changed
FROM j
"""

IMPORT_SUMMARY_SQL = f"""
WITH a AS (SELECT upload_id FROM uploads WHERE lower(file_name) LIKE '%.csv'),
hits AS (SELECT w.upload_id, count(*) FILTER (WHERE p.id IS NOT NULL) AS updated,
                count(*) AS keys
         FROM {_WINNERS} w LEFT JOIN products p ON lower(p.sku) = w.key
         WHERE w.key IS NOT NULL GROUP BY w.upload_id),
s AS (SELECT a.upload_id, coalesce(st.bad_width OR st.null_sku OR st.null_name, false) AS failed,
             coalesce(st.total, 0) AS total,
             coalesce(h.updated, 0) AS updated, coalesce(h.keys, 0) AS keys
      FROM a LEFT JOIN {_STATUS} st USING (upload_id) LEFT JOIN hits h USING (upload_id))
SELECT upload_id, CASE WHEN failed THEN 'FAILURE' ELSE 'SUCCESS' END AS status,
       CASE WHEN NOT failed THEN total END AS total,
       CASE WHEN NOT failed THEN updated END AS updated,
       CASE WHEN NOT failed THEN keys - updated END AS created
FROM s
"""

IMPORT_PROGRESS_SQL = f"""
SELECT upload_id,
       CASE WHEN total = 0 THEN 0 ELSE CAST(trunc(updated / total * 100) AS INTEGER) END AS after_update,
       CASE WHEN total = 0 THEN 100 ELSE CAST(trunc((updated + created) / total * 100) AS INTEGER) END AS final
FROM ({IMPORT_SUMMARY_SQL}) WHERE status = 'SUCCESS'
"""

# Names of only white space do not count as edits of a form.
_EDGE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"

EDITS_LOST_TO_IMPORTS_SQL = f"""
WITH good AS (
  SELECT u.upload_id, u.uploaded_at FROM uploads u LEFT JOIN {_STATUS} st USING (upload_id)
  WHERE lower(u.file_name) LIKE '%.csv' AND NOT coalesce(st.bad_width OR st.null_sku OR st.null_name, false)),
edits AS (
  SELECT DISTINCT p.id, p.sku, r.request_id, r.requested_at FROM product_requests r JOIN products p ON p.id = r.product_id
  WHERE r.action IN ('update', 'save') AND (r.name IS NOT NULL OR r.description IS NOT NULL)
    AND (r.action = 'update' OR coalesce(regexp_replace(r.name, '{_EDGE_SPACE}', '', 'g'), '') <> '')),
latest AS (SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY id ORDER BY request_id DESC) = 1)
SELECT l.id, l.request_id, w.upload_id, g.uploaded_at, w.name, w.description
FROM latest l JOIN {_WINNERS} w ON w.key = lower(l.sku) JOIN good g ON g.upload_id = w.upload_id
WHERE g.uploaded_at > l.requested_at
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY g.uploaded_at, w.upload_id) = 1
"""

_MERGED_U = f"""(
  WITH st AS (SELECT coalesce((SELECT bad_width OR null_sku OR null_name FROM {_STATUS}
                               WHERE upload_id = {_U}), false) AS failed),
  upd AS (SELECT p.id,
                 CASE WHEN w.key IS NOT NULL THEN w.sku ELSE p.sku END AS sku,
                 CASE WHEN w.key IS NOT NULL THEN w.name ELSE p.name END AS name,
                 CASE WHEN w.key IS NOT NULL THEN w.description ELSE p.description END AS description,
                 p.active
          FROM products p LEFT JOIN {_WU} w ON lower(p.sku) = w.key),
  ins AS ({INSERT_NEW_PRODUCTS_SQL})
  SELECT * FROM upd WHERE NOT (SELECT failed FROM st)
  UNION ALL SELECT * FROM ins WHERE NOT (SELECT failed FROM st)
  UNION ALL SELECT id, sku, name, description, active FROM products WHERE (SELECT failed FROM st))"""

IMPORT_MERGE_SQL = f"SELECT id, sku, name, description, active FROM {_MERGED_U}"

IMPORT_THEN_LIST_SQL = rf"""
SELECT sku, name, description, active, id FROM {_MERGED_U}
WHERE active AND (sku ILIKE '%steel%' ESCAPE '\' OR name ILIKE '%steel%' ESCAPE '\'
                  OR description ILIKE '%steel%' ESCAPE '\')
ORDER BY id DESC LIMIT 20
"""
