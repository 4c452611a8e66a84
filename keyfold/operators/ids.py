"""Distributed numbering and size-checked broadcasts.

New catalog and webhook rows get consecutive ids after the table's last id,
in a given order.  A ``row_number()`` over an unpartitioned window would pull
every row into one task, so the rows are instead range-partitioned on the
order, sorted inside each partition and checkpointed so the split is fixed.
Each row's position inside its partition comes from the written
``monotonically_increasing_id`` (partition index in the upper bits), and each
partition's offset is the total size of the partitions before it: a table
with one row per partition, small by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import checkpoint_root, work_path
from keyfold.sources import hadoopfs

# A written table below this many bytes may be broadcast to every executor.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Hash values that tell most unwanted rows apart; at most so many are broadcast.
BUCKETS = 1 << 23


def number_rows(df: DataFrame, order_by: list[Column | str], out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order_by`` order.

    The order must be total (no ties) for the numbers to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pid = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(pid.alias("_pid")).count().collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(row["_pid"]), running))
        running += int(row["count"])
    offset_df = spark.createDataFrame(offsets, "_pid long, _off long")
    return (
        ordered.withColumn("_pid", pid)
        .join(F.broadcast(offset_df), "_pid")
        .withColumn(out, F.col("_off") + F.col("_mid")
                    - F.shiftleft(F.col("_pid"), 33) + F.lit(1))
        .drop("_mid", "_pid", "_off")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` once as Parquet in the shared work folder.

    Unlike ``checkpoint()``, which computes an uncached plan twice, this
    computes it once; later actions scan the written files.
    """
    path = work_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def likely_rows(df: DataFrame, wanted: DataFrame, on: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``on`` columns are those of a ``wanted`` row, and a few others with an equal hash.

    For a join that needs few rows of a large table: the others are dropped where they are
    read, as only hashes of the wanted rows are sent to every task.
    """
    bucket = F.pmod(F.xxhash64(*on), F.lit(BUCKETS)).alias("_bucket")
    hashes = materialize(wanted.select(bucket).distinct())
    return df.select("*", bucket).join(F.broadcast(hashes), "_bucket", "left_semi").drop("_bucket")


def estimated_bytes(df: DataFrame) -> int:
    """The planner's size estimate of ``df``: the file size for written tables."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


class Stages:
    """Written stages of one job, of which only the latest is kept.

    For loops that rewrite a table in each pass: once a stage is complete, nothing
    reads the one before it.  Only folders that this object wrote are deleted.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._last: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the previous stage, then delete that stage."""
        path = work_path(self.spark, "stage")
        df.write.parquet(path)
        if self._last is not None:
            hadoopfs.delete_folder(self.spark, self._last)
        self._last = path
        return self.spark.read.parquet(path)
