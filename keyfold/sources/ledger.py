"""The audit table of imports: one row per import, kept beside the catalog they change.

Every run of imports writes its rows to a folder of its own, ``_imports/run=<name>``.
A run that is repeated after a failure replaces its folder, so a row is never lost or
doubled, and rows of batch and streaming imports are read together.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.schemas import IMPORT_REPORT
from keyfold.sources import hadoopfs
from keyfold.sources.tables import VersionedTable


class ImportLedger:
    """Outcomes of all imports into ``store``."""

    def __init__(self, store: VersionedTable):
        self.spark = store.spark
        self.root = os.path.join(store.root, "_imports")

    def record(self, report: DataFrame, run: str | None = None) -> None:
        """Keep ``report``, one row per import; missing columns become NULL.

        ``run`` names the run; without a name the run is a new one.
        """
        run = run or f"batch-{uuid.uuid4().hex[:12]}"
        columns = [(F.col(f.name) if f.name in report.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                   for f in IMPORT_REPORT.fields]
        report.select(*columns).write.mode("overwrite").parquet(os.path.join(self.root, f"run={run}"))

    def rows(self, runs: list[str] | None = None) -> DataFrame:
        """All rows, or those of ``runs``; no rows before the first import."""
        runs = self.runs() if runs is None else runs
        if not runs:
            return self.spark.createDataFrame([], IMPORT_REPORT)
        return self.spark.read.schema(IMPORT_REPORT).parquet(*[os.path.join(self.root, f"run={r}") for r in runs])

    def runs(self) -> list[str]:
        """Names of all runs."""
        names = hadoopfs.list_names(self.spark, self.root)
        return [n.partition("=")[2] for n in names if n.startswith("run=")]

    def outcome(self, stored_name: str) -> DataFrame:
        """What became of one uploaded file."""
        return self.rows().filter(F.col("stored_name") == stored_name)
