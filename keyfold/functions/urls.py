"""Webhook URL validation and normal form.

A URL is accepted when it has an http or https scheme in any case, then
``://``, a non-empty host made of letters, digits, hyphens and dots, an
optional port, and the whole value is at most 2083 characters.  The stored
normal form lower-cases scheme and host, drops the default port (80 for
http, 443 for https), turns an empty path into ``/`` and keeps path, query
and fragment as typed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_URL_LENGTH = 2083

# scheme, host, optional port, rest (path, query and fragment)
_URL_RE = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([A-Za-z0-9.\-]+)(:[0-9]+)?([/?#].*)?\z"


def _part(url: Column, idx: int) -> Column:
    return F.regexp_extract(url, _URL_RE, idx)


def url_is_valid(url: Column | str) -> Column:
    """True for an acceptable http(s) URL; false for NULL or anything else."""
    col = F.col(url) if isinstance(url, str) else url
    scheme = F.lower(_part(col, 1))
    ok = (
        col.rlike(_URL_RE)
        & scheme.isin("http", "https")
        & (F.length(col) <= MAX_URL_LENGTH)
    )
    return F.coalesce(ok, F.lit(False))


def normalize_url(url: Column | str) -> Column:
    """The stored form of a valid URL; NULL when the URL is not valid."""
    col = F.col(url) if isinstance(url, str) else url
    scheme = F.lower(_part(col, 1))
    host = F.lower(_part(col, 2))
    port = _part(col, 3)
    rest = _part(col, 4)
    default_port = ((scheme == "http") & (port == ":80")) | (
        (scheme == "https") & (port == ":443"))
    port_kept = F.when(default_port, F.lit("")).otherwise(port)
    path = F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    normal = F.concat(scheme, F.lit("://"), host, port_kept, path)
    return F.when(url_is_valid(col), normal)
