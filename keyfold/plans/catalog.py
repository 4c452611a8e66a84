"""Catalog read jobs: search, filters, pages, constraint checks, round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators import search as S
from keyfold.operators.constraints import table_violations
from keyfold.plans.common import table
from keyfold.schemas import PRODUCTS
from keyfold.session import work_path
from keyfold.sources.tables import VersionedTable


def search_text(spark: SparkSession, base_dir: str, term: str = "steel") -> DataFrame:
    """Catalog rows whose sku, name or description contains ``term``, any case."""
    return S.search_text(table(spark, base_dir, "products"), term)


def filter_active(spark: SparkSession, base_dir: str, active: bool | None = True) -> DataFrame:
    """Catalog rows with the given active flag (None keeps every row)."""
    return S.filter_active(table(spark, base_dir, "products"), active)


def paginate_products(spark: SparkSession, base_dir: str, page: int = 1,
                      per_page: int = 20) -> DataFrame:
    """One page of the catalog, highest id first."""
    return S.paginate(table(spark, base_dir, "products"), page, per_page)


def list_products(spark: SparkSession, base_dir: str, search: str = "",
                  active: bool | None = None, page: int = 1, per_page: int = 20) -> DataFrame:
    """The list screen: search, active filter, page."""
    return S.list_products(table(spark, base_dir, "products"), page, per_page, search, active)


def search_match_count(spark: SparkSession, base_dir: str, search: str = "",
                       active: bool | None = None) -> DataFrame:
    """How many rows the list screen would page through."""
    return S.search_match_count(table(spark, base_dir, "products"), search, active)


def check_catalog_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """NOT NULL and uniqueness violations of the catalog as given."""
    return table_violations(table(spark, base_dir, "products"))


def table_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the catalog as a new version and read the latest version back."""
    store = VersionedTable(spark, work_path(spark, "roundtrip"), PRODUCTS)
    store.write(table(spark, base_dir, "products"), job="roundtrip")
    return store.read()


# Equivalent SQL (DuckDB, tables as views) for the jobs above with defaults.
SEARCH_TEXT_SQL = r"""
SELECT id, sku, name, description, active FROM products
WHERE sku ILIKE '%steel%' ESCAPE '\' OR name ILIKE '%steel%' ESCAPE '\'
   OR description ILIKE '%steel%' ESCAPE '\'
"""

FILTER_ACTIVE_SQL = """
SELECT id, sku, name, description, active FROM products WHERE active = true
"""

PAGINATE_PRODUCTS_SQL = """
SELECT sku, name, description, active, id FROM products ORDER BY id DESC LIMIT 20 OFFSET 0
"""

LIST_PRODUCTS_SQL = PAGINATE_PRODUCTS_SQL

SEARCH_MATCH_COUNT_SQL = """
SELECT count(*) AS matches FROM products
"""

CHECK_CATALOG_CONSTRAINTS_SQL = """
SELECT 'null_' || c AS kind, id, lower(sku) AS key, 1::BIGINT AS n
FROM (SELECT *, unnest(['id', 'sku', 'name', 'active']) AS c FROM products)
WHERE (c = 'id' AND id IS NULL) OR (c = 'sku' AND sku IS NULL)
   OR (c = 'name' AND name IS NULL) OR (c = 'active' AND active IS NULL)
UNION ALL
SELECT 'dup_id', id, NULL, count(*) FROM products WHERE id IS NOT NULL
GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'dup_key', NULL, lower(sku), count(*) FROM products WHERE sku IS NOT NULL
GROUP BY lower(sku) HAVING count(*) > 1
"""

TABLE_ROUNDTRIP_SQL = """
SELECT id, sku, name, description, active FROM products
"""
