"""Column expressions shared by the jobs.  All run JVM-side."""

from keyfold.functions.text import (
    catalog_key,
    is_blank,
    like_contains_pattern,
    matches_any,
    trim_edges,
    truncated_percent,
)
from keyfold.functions.urls import normalize_url, url_is_valid
from keyfold.functions.files import is_csv_name

__all__ = [
    "catalog_key",
    "is_blank",
    "like_contains_pattern",
    "matches_any",
    "trim_edges",
    "truncated_percent",
    "normalize_url",
    "url_is_valid",
    "is_csv_name",
]
