"""Upload and feed reports: admission, headers, shapes, quality and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions.files import is_csv_name
from keyfold.operators import overlaps, textindex
from keyfold.operators import profile as R
from keyfold.operators.ids import materialize
from keyfold.plans.common import table
from keyfold.sources import csvfeed


def csv_malformed_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each file that suppliers sent can be imported, judged by its bytes.

    Columns: file_id, status (ok, field_count, invalid_utf8, unclosed_quote), has_cr,
    has_bom, encoding (as detected), records (non-blank; 0 where the file is unreadable).
    """
    files = table(spark, base_dir, "raw_files").filter(is_csv_name("file_name"))
    return csvfeed.file_outcomes(csvfeed.parse_uploads(files, "file_id"), key="file_id")


def upload_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each upload, the earlier upload that shares most products with it."""
    return overlaps.upload_overlaps(table(spark, base_dir, "uploads"), table(spark, base_dir, "feed_rows"))


def relisted_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose name uploads list again under a new sku."""
    return textindex.relisted_products(*[table(spark, base_dir, t) for t in ("products", "uploads", "feed_rows")])


def csv_discover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which uploads the import admits, by file name."""
    return R.csv_discover(table(spark, base_dir, "uploads"))


def header_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admitted uploads whose first line is not the expected header."""
    return R.header_mismatch_report(table(spark, base_dir, "uploads"))


def feed_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload, counts showing how clean its records are."""
    return R.feed_quality_profile(table(spark, base_dir, "uploads"),
                                  table(spark, base_dir, "feed_rows"))


def record_shape_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admitted uploads with records of the wrong width."""
    return R.record_shape_check(table(spark, base_dir, "uploads"),
                                table(spark, base_dir, "feed_rows"))


def check_feed_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """NOT NULL violations among winners that would roll back an import."""
    return R.check_feed_constraints(table(spark, base_dir, "uploads"),
                                    table(spark, base_dir, "feed_rows"))


def quarantine_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records that make admitted uploads fail, with the reason, written to a table of their own."""
    return materialize(R.quarantine_feed_records(table(spark, base_dir, "uploads"),
                                                 table(spark, base_dir, "feed_rows")))


def sku_casing_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys spelled more than one way across catalog and feed."""
    return R.sku_casing_variants(table(spark, base_dir, "products"),
                                 table(spark, base_dir, "feed_rows"))


def top_feed_keys(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The most frequent keys across all feed records, exact."""
    return R.top_feed_keys(table(spark, base_dir, "products"),
                           table(spark, base_dir, "feed_rows"), k)


def approx_top_feed_keys(spark: SparkSession, base_dir: str, s: float = 0.01) -> DataFrame:
    """Approximate heavy-hitter keys within a 0.001 share of records."""
    return R.approx_top_feed_keys(table(spark, base_dir, "feed_rows"), s)


def approx_distinct_feed_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct keys per upload and overall."""
    return R.approx_distinct_feed_keys(table(spark, base_dir, "feed_rows"))


def late_upload_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads that arrived after an upload with a larger id."""
    return R.late_upload_report(table(spark, base_dir, "uploads"))


# Equivalent SQL (DuckDB, tables as views) for the exact reports above.
_ADMITTED = "(SELECT upload_id FROM uploads WHERE lower(file_name) LIKE '%.csv')"
_RECORDS = """(SELECT upload_id, line_no, any_value(fields) AS fields
               FROM feed_rows GROUP BY upload_id, line_no)"""
_THREE = f"""(SELECT upload_id, line_no, fields[1] AS name, fields[2] AS sku,
                     fields[3] AS description, lower(fields[2]) AS key
              FROM {_RECORDS} WHERE len(fields) = 3)"""
_WINNERS = f"""(SELECT upload_id, key, line_no, name, sku, description, n FROM (
                  SELECT *, row_number() OVER (PARTITION BY upload_id, key ORDER BY line_no) AS rn,
                         count(*) OVER (PARTITION BY upload_id, key) AS n
                  FROM {_THREE}) WHERE rn = 1)"""

CSV_DISCOVER_SQL = """
SELECT upload_id, stored_name, coalesce(lower(file_name) LIKE '%.csv', false) AS admitted
FROM uploads
"""

HEADER_MISMATCH_REPORT_SQL = f"""
WITH h AS (
  SELECT upload_id, header,
         list_transform(string_split(header, ','), lambda p: lower(trim(p))) AS parts
  FROM uploads WHERE upload_id IN {_ADMITTED}
    AND (header IS NULL OR header <> 'name,sku,description'))
SELECT upload_id, header,
  CASE WHEN header IS NULL THEN 'empty'
       WHEN parts = ['name', 'sku', 'description'] THEN 'case'
       WHEN len(parts) = 3 AND list_sort(parts) = ['description', 'name', 'sku'] THEN 'order'
       WHEN len(parts) > 3 AND parts[1:3] = ['name', 'sku', 'description'] THEN 'extra'
       ELSE 'no_header' END AS kind
FROM h
"""

RECORD_SHAPE_CHECK_SQL = f"""
SELECT upload_id, count(*) AS bad_records, min(line_no) AS first_bad_line,
       list_sort(list_distinct(list(CAST(len(fields) AS INTEGER)))) AS widths
FROM {_RECORDS}
WHERE len(fields) NOT IN (0, 3) AND upload_id IN {_ADMITTED}
GROUP BY upload_id
"""

CHECK_FEED_CONSTRAINTS_SQL = f"""
SELECT upload_id, 'null_sku' AS kind, line_no FROM {_WINNERS}
WHERE sku IS NULL AND upload_id IN {_ADMITTED}
UNION ALL
SELECT upload_id, 'null_name', line_no FROM {_WINNERS}
WHERE name IS NULL AND upload_id IN {_ADMITTED}
"""

QUARANTINE_FEED_RECORDS_SQL = f"""
WITH r AS (SELECT * FROM {_RECORDS} WHERE len(fields) > 0 AND upload_id IN {_ADMITTED}),
w AS (SELECT upload_id, line_no FROM {_WINNERS} WHERE key IS NOT NULL AND name IS NULL)
SELECT upload_id, line_no, 'field_count' AS reason, fields FROM r WHERE len(fields) <> 3
UNION ALL
SELECT upload_id, line_no, 'null_sku', fields FROM r WHERE len(fields) = 3 AND fields[2] IS NULL
UNION ALL
SELECT r.upload_id, r.line_no, 'null_name', r.fields FROM r
JOIN w ON r.upload_id = w.upload_id AND r.line_no = w.line_no
"""

FEED_QUALITY_PROFILE_SQL = f"""
WITH raw AS (SELECT upload_id, count(*) AS n FROM feed_rows GROUP BY upload_id),
s AS (SELECT upload_id, count(*) AS records,
        count(*) FILTER (WHERE len(fields) = 0) AS blank,
        count(*) FILTER (WHERE len(fields) NOT IN (0, 3)) AS bad_width,
        count(*) FILTER (WHERE len(fields) = 3 AND fields[2] IS NULL) AS null_sku,
        count(*) FILTER (WHERE len(fields) = 3 AND fields[2] = '') AS empty_sku,
        count(*) FILTER (WHERE len(fields) = 3 AND fields[2] IS NOT NULL
          AND regexp_matches(fields[2], '^\\s|\\s$')) AS padded_sku,
        count(*) FILTER (WHERE len(fields) = 3 AND fields[1] IS NULL) AS null_name,
        count(*) FILTER (WHERE len(fields) = 3 AND fields[1] = '') AS empty_name,
        count(DISTINCT CASE WHEN len(fields) = 3 THEN lower(fields[2]) END) AS keys,
        count(*) FILTER (WHERE len(fields) = 3 AND fields[2] IS NOT NULL) AS with_sku
      FROM {_RECORDS} GROUP BY upload_id)
SELECT u.upload_id, coalesce(records, 0) AS records,
       coalesce(raw.n, 0) - coalesce(records, 0) AS repeats,
       coalesce(blank, 0) AS blank, coalesce(bad_width, 0) AS bad_width,
       coalesce(null_sku, 0) AS null_sku, coalesce(empty_sku, 0) AS empty_sku,
       coalesce(padded_sku, 0) AS padded_sku, coalesce(null_name, 0) AS null_name,
       coalesce(empty_name, 0) AS empty_name, coalesce(keys, 0) AS keys,
       coalesce(with_sku, 0) - coalesce(keys, 0) AS dup_records
FROM uploads u LEFT JOIN raw USING (upload_id) LEFT JOIN s USING (upload_id)
"""

SKU_CASING_VARIANTS_SQL = f"""
WITH f AS (SELECT key, sku FROM {_THREE} WHERE sku IS NOT NULL),
sp AS (SELECT key, sku FROM f UNION SELECT lower(sku), sku FROM products),
agg AS (SELECT key, list_sort(list(sku)) AS spellings FROM sp GROUP BY key
        HAVING count(*) >= 2)
SELECT a.key, a.spellings,
       (SELECT count(*) FROM f WHERE f.key = a.key) AS records,
       EXISTS (SELECT 1 FROM products p WHERE lower(p.sku) = a.key) AS in_catalog
FROM agg a
"""

TOP_FEED_KEYS_SQL = f"""
WITH f AS (SELECT key, upload_id FROM {_THREE} WHERE sku IS NOT NULL),
k AS (SELECT key, count(*) AS records, count(DISTINCT upload_id) AS uploads
      FROM f GROUP BY key ORDER BY records DESC, key ASC LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key ASC) AS INTEGER) AS rank,
       key, records, uploads,
       EXISTS (SELECT 1 FROM products p WHERE lower(p.sku) = k.key) AS in_catalog
FROM k
"""

LATE_UPLOAD_REPORT_SQL = """
WITH m AS (SELECT upload_id, uploaded_at,
             max(uploaded_at) OVER (ORDER BY upload_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
           FROM uploads)
SELECT upload_id, uploaded_at,
       CAST(floor((epoch_us(prev) - epoch_us(uploaded_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM m WHERE prev > uploaded_at
"""

UPLOAD_OVERLAPS_SQL = """
WITH k AS (SELECT DISTINCT u.upload_id, u.uploaded_at, lower(f.fields[2]) AS key
           FROM feed_rows f JOIN uploads u USING (upload_id)
           WHERE lower(u.file_name) LIKE '%.csv' AND len(f.fields) = 3 AND f.fields[2] IS NOT NULL),
n AS (SELECT upload_id, count(*) AS keys FROM k GROUP BY upload_id),
pairs AS (SELECT a.upload_id, b.upload_id AS earlier_id, count(*) AS shared FROM k a JOIN k b USING (key)
          WHERE (b.uploaded_at, b.upload_id) < (a.uploaded_at, a.upload_id) GROUP BY ALL)
SELECT upload_id, keys, earlier_id, shared, shared / keys AS share FROM pairs JOIN n USING (upload_id)
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY shared DESC, earlier_id) = 1
"""

_EDGE = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+"

RELISTED_PRODUCTS_SQL = rf"""
WITH r AS (SELECT regexp_replace(f.fields[1], '^{_EDGE}|{_EDGE}$', '', 'g') AS name, lower(f.fields[2]) AS key
           FROM feed_rows f JOIN uploads u USING (upload_id)
           WHERE lower(u.file_name) LIKE '%.csv' AND len(f.fields) = 3 AND f.fields[2] IS NOT NULL),
n AS (SELECT name, count(DISTINCT key) AS new_keys FROM r
      WHERE name <> '' AND key NOT IN (SELECT lower(sku) FROM products WHERE sku IS NOT NULL) GROUP BY name)
SELECT n.name, p.id, n.new_keys FROM n JOIN products p
  ON lower(p.sku) LIKE '%' || lower(n.name) || '%' ESCAPE '\'
  OR lower(p.name) LIKE '%' || lower(n.name) || '%' ESCAPE '\'
  OR lower(p.description) LIKE '%' || lower(n.name) || '%' ESCAPE '\'
"""
