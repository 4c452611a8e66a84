"""File-name rules for uploads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Glob that admits the same names as ``is_csv_name`` when listing a folder.
CSV_GLOB = "*.[cC][sS][vV]"


def is_csv_name(name: Column | str) -> Column:
    """True when a file name ends in ``.csv`` in any letter case."""
    col = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.lower(col).endswith(".csv"), F.lit(False))
