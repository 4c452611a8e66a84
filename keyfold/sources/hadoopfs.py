"""Small files through the Hadoop FileSystem API of the session.

Version markers are a few hundred bytes; writing them with a Spark job would
cost a job each.  The Hadoop FileSystem API reaches the same storage as
Spark (local disk, HDFS, object stores) directly from the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` with ``text``; fails if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; an empty list when the folder does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path`` and all in it; callers pass only folders they wrote themselves."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> list[tuple[str, int, int]]:
    """(path, length, modification millis) of files in ``folder`` matching ``glob``.

    Raises ``FileNotFoundError`` when the folder does not exist.
    """
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        raise FileNotFoundError(folder)
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(p, glob)
    statuses = fs.globStatus(pattern) or []
    return [(s.getPath().toString(), int(s.getLen()), int(s.getModificationTime()))
            for s in statuses if s.isFile()]
