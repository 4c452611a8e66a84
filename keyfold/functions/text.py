"""Text expressions: the catalog key, trimming and LIKE search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the edges of form input: the white space and line
# terminators that a browser's String.prototype.trim removes, plus NEL.
EDGE_WHITESPACE = (
    "\\t\\n\\u000B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"
)
_EDGE_RE = f"^[{EDGE_WHITESPACE}]+|[{EDGE_WHITESPACE}]+$"


def catalog_key(sku: Column | str) -> Column:
    """The case-insensitive business key: Unicode lower-case, untrimmed.

    NULL stays NULL, so records without a sku group together under a NULL key
    and never match a catalog row.
    """
    return F.lower(F.col(sku) if isinstance(sku, str) else sku)


def trim_edges(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space; inner space stays."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_RE, "")


def is_blank(c: Column | str) -> Column:
    """True for NULL or the empty string (after any trimming done before)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == F.lit(""))


def like_contains_pattern(term: str) -> str:
    """The ``%term%`` LIKE pattern for a search term, with wildcards live.

    ``%`` and ``_`` in the term keep their wildcard meaning and a backslash
    makes the next character literal.  Spark's LIKE rejects a backslash in
    front of an ordinary character, so such a backslash is dropped (the
    character is literal either way); a trailing backslash is a literal
    backslash.
    """
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 < len(term):
                nxt = term[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def matches_any(columns: list[str], term: str) -> Column:
    """Case-insensitive ``%term%`` match on any of ``columns``.

    A NULL column never blocks a match on another one: NULL OR true is true.
    """
    pattern = like_contains_pattern(term)
    cond = None
    for c in columns:
        hit = F.col(c).ilike(pattern)
        cond = hit if cond is None else (cond | hit)
    return F.coalesce(cond, F.lit(False))


def truncated_percent(part: Column, total: Column, empty: int) -> Column:
    """``int((part / total) * 100)`` in double precision, truncated.

    ``empty`` is the value reported when ``total`` is zero.
    """
    ratio = part.cast("double") / total.cast("double") * F.lit(100.0)
    return F.when(total == 0, F.lit(empty)).otherwise(F.floor(ratio).cast("int"))
