"""Searching, filtering and paging tables, newest id first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions import matches_any
from keyfold.schemas import LIST_COLUMNS

SEARCH_COLUMNS = ["sku", "name", "description"]
# A page that ends within this many rows is found by sorting alone.
SORTED_ROWS = 100_000
# Ranges of ids that are counted at a time to find a later page.
ID_RANGES = 1000
LEAST_ID = -2 ** 63


def search_text(df: DataFrame, term: str, columns: list[str] = SEARCH_COLUMNS) -> DataFrame:
    """Rows where any column contains ``term`` ignoring case; '' keeps all.

    ``%`` and ``_`` in the term are wildcards and a backslash escapes the
    next character.  The term is not trimmed.
    """
    if term is None or term == "":
        return df
    return df.filter(matches_any(columns, term))


def filter_active(df: DataFrame, active: bool | None = None,
                  column: str = "active") -> DataFrame:
    """Three-way filter: True, False, or None for every row."""
    if active is None:
        return df
    return df.filter(F.col(column) == F.lit(bool(active)))


def page_bounds(page: int, per_page: int) -> tuple[int, int]:
    """(skip, limit) of a 1-based page; pages below 1 are page 1."""
    if per_page < 0:
        raise ValueError("per_page must not be negative")
    return (max(int(page), 1) - 1) * per_page, per_page


def newest_first(df: DataFrame, skip: int, limit: int, id_column: str = "id",
                 sorted_rows: int = SORTED_ROWS) -> DataFrame:
    """Order by id descending, skip ``skip`` rows and keep ``limit``.

    Spark plans this as a top-k (``TakeOrderedAndProject``) without a full sort or
    shuffle of the table, but each task then keeps ``skip + limit`` rows.  Where that is
    over ``sorted_rows``, the ids between which the page lies are found by counting, and
    only the rows between them are read and sorted.
    """
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must not be negative")
    if limit and skip + limit > sorted_rows:
        low, high, skip = _page_ids(df, skip, limit, id_column, sorted_rows)
        inside = F.col(id_column).between(low, high) if high is not None else F.lit(False)
        # Rows without an id come last.
        df = df.filter(inside | F.col(id_column).isNull() if low == LEAST_ID or high is None else inside)
    ordered = df.orderBy(F.col(id_column).desc())
    if skip:
        ordered = ordered.offset(skip)
    return ordered.limit(limit)


def _page_ids(df: DataFrame, skip: int, limit: int, id_column: str, sorted_rows: int) -> tuple[int, int | None, int]:
    """The least and largest id that a page can hold, and how many rows to skip between them.

    Counts rows in equal ranges of ids, then again within those that hold the page, until
    few enough are left.  ``high`` is None when all rows with an id come before the page.
    """
    low, high = df.agg(F.min(id_column), F.max(id_column)).first()
    if low is None:
        return LEAST_ID, None, skip
    while True:
        width = (high - low) // ID_RANGES + 1
        place = F.expr(f"(`{id_column}` - {low}L) div {width}L")
        counts = dict(df.filter(F.col(id_column).between(low, high)).groupBy(place.alias("r")).count().collect())
        first, before, held = None, 0, 0
        for r in sorted(counts, reverse=True):
            if first is None and before + counts[r] <= skip:
                before += counts[r]
                continue
            first = r if first is None else first
            last, held = r, held + counts[r]
            if before + held >= skip + limit:
                break
        else:
            if first is None:
                return LEAST_ID, None, skip - before
            return LEAST_ID, low + (first + 1) * width - 1, skip - before
        narrower = (low + last * width, min(high, low + (first + 1) * width - 1))
        settled = width == 1 or held <= limit + sorted_rows or narrower == (low, high)
        (low, high), skip = narrower, skip - before
        if settled:
            return low, high, skip


def paginate(df: DataFrame, page: int = 1, per_page: int = 20) -> DataFrame:
    """One page of catalog rows, highest id first, in list-screen columns."""
    skip, limit = page_bounds(page, per_page)
    return newest_first(df, skip, limit).select(*LIST_COLUMNS)


def list_products(df: DataFrame, page: int = 1, per_page: int = 20,
                  search: str = "", active: bool | None = None) -> DataFrame:
    """The list screen: search, active filter, then one page."""
    kept = filter_active(search_text(df, search), active)
    return paginate(kept, page, per_page)


def search_match_count(df: DataFrame, search: str = "",
                       active: bool | None = None) -> DataFrame:
    """One row: how many rows the list screen pages through."""
    kept = filter_active(search_text(df, search), active)
    return kept.agg(F.count(F.lit(1)).alias("matches"))


def list_webhooks(df: DataFrame, skip: int = 0, limit: int = 100,
                  event: str | None = "") -> DataFrame:
    """Webhooks newest first, optionally for one exact event; disabled included."""
    if event:
        df = df.filter(F.col("event") == F.lit(event))
    return newest_first(df, skip, limit)
