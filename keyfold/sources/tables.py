"""Project tables and the versioned table store.

Project tables are one Parquet file (or folder) per table in a base folder.

``VersionedTable`` keeps every state of a mutable table as its own Parquet
folder, ``v=<n>-<attempt>``, next to a small JSON marker, ``_markers/<n>.json``,
written after the data.  Readers take the highest version that has a marker, so a write
that fails half way leaves the previous version as the one read, the next attempt
writes to a folder of its own, and the folder being read is never overwritten.  The marker also stores ``last_id``
(ids are never reused, even after deletes) and the summary of the job that
made the version.  The store assumes a single writer.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators.constraints import require_valid
from keyfold.sources import hadoopfs


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one project table from ``base_dir``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class Version:
    version: int
    data_path: str
    last_id: int | None
    job: str | None
    summary: dict


class VersionedTable:
    """A table whose states are immutable, numbered Parquet folders."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 id_column: str = "id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.id_column = id_column

    # -- reading -----------------------------------------------------------
    def _markers(self) -> str:
        return os.path.join(self.root, "_markers")

    def newest_first(self) -> Iterator[Version]:
        """All versions from the latest back; a marker is read when it is reached."""
        names = [n for n in hadoopfs.list_names(self.spark, self._markers()) if n.endswith(".json")]
        for name in sorted(names, key=lambda n: int(n.removesuffix(".json")), reverse=True):
            m = json.loads(hadoopfs.read_text(self.spark, os.path.join(self._markers(), name)))
            yield Version(m["version"], m["data_path"], m.get("last_id"), m.get("job"),
                          m.get("summary") or {})

    def versions(self) -> list[Version]:
        return list(self.newest_first())[::-1]

    def latest(self) -> Version | None:
        return next(self.newest_first(), None)

    def read(self, version: Version | None = None) -> DataFrame:
        """The latest complete version, or an empty table if none exists."""
        v = version or self.latest()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(v.data_path)

    def last_id(self) -> int:
        v = self.latest()
        return int(v.last_id or 0) if v is not None else 0

    # -- writing -----------------------------------------------------------
    def register(self, data_path: str, last_id: int | None = None,
                 job: str = "register", summary: dict | None = None) -> Version:
        """Adopt existing Parquet data as the next version without copying.

        ``last_id`` defaults to the largest id in the data.
        """
        if last_id is None:
            df = self.spark.read.schema(self.schema).parquet(data_path)
            last_id = _max_id(df, self.id_column)
        prev = self.latest()
        return self._mark((prev.version + 1) if prev else 1, data_path, last_id, job,
                          summary or {})

    def write(self, df: DataFrame, last_id: int | None = None,
              job: str = "write", summary: dict | None = None) -> Version:
        """Write ``df`` as the next version.

        ``last_id`` never falls: it is the larger of the given value and the
        previous version's.  Without a given value the largest id written
        counts too.  Rows that break the table's constraints raise
        ``ConstraintViolation``, and the version read stays the one before.
        """
        prev = self.latest()
        number = (prev.version + 1) if prev else 1
        data_path = os.path.join(self.root, f"v={number:08d}-{uuid.uuid4().hex[:8]}")
        df.select([f.name for f in self.schema.fields]).write.parquet(data_path)
        written = self.spark.read.parquet(data_path)
        require_valid(written, self.schema)
        if last_id is None:
            last_id = _max_id(written, self.id_column)
        floor = max(int(prev.last_id or 0) if prev else 0, int(last_id))
        return self._mark(number, data_path, floor, job, summary or {})

    def _mark(self, number: int, data_path: str, last_id: int, job: str,
              summary: dict) -> Version:
        marker = {"version": number, "data_path": data_path, "last_id": int(last_id),
                  "job": job, "summary": summary}
        hadoopfs.write_text(self.spark, os.path.join(self._markers(), f"{number:08d}.json"),
                            json.dumps(marker, sort_keys=True))
        return Version(number, data_path, int(last_id), job, summary)


def _max_id(df: DataFrame, id_column: str) -> int:
    value = df.agg(F.max(id_column)).first()[0]
    return int(value) if value is not None else 0
