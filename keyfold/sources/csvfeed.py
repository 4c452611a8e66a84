"""Reading uploaded CSV files by position.

An upload is a UTF-8 CSV file whose first line is discarded whatever it
says; every later record's fields map by position to ``name, sku,
description``.  An unquoted empty field is NULL and a quoted one (``""``) is
the empty string; white space, quotes and line breaks inside quotes are kept.
A blank line is an empty record that is skipped but still counted, so
record numbers match the file.  A file with a record of another width, bytes
that are not UTF-8 or an unclosed quote fails as a whole.

Files are listed with Spark's binary file source (a missing folder raises) and
parsed by Spark's own text functions, so files are read in parallel and no Python
worker or driver sees their bytes.  Spark's CSV reader is not used because it neither
numbers records nor tells a record of another width from one with empty fields.  Like
any CSV with quoted line breaks, a single file cannot be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.files import CSV_GLOB
from keyfold.operators.ids import materialize
from keyfold.sources import hadoopfs

OK = "ok"
FIELD_COUNT = "field_count"
INVALID_UTF8 = "invalid_utf8"
UNCLOSED_QUOTE = "unclosed_quote"

UTF8 = "UTF-8"

# A quoted field with its quotes, or characters up to the next comma or line end.  All
# repetitions are possessive, which Java matches in a loop however long a field is.
_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+'
_RECORD = rf"\G(?!\z)(?:{_FIELD})(?:,(?:{_FIELD}))*+(?:\r\n|[\r\n]|\z)"


def list_uploads(spark: SparkSession, folder: str, admitted_only: bool = True) -> DataFrame:
    """Files in ``folder`` with path, name, size and modification time.

    ``admitted_only`` keeps names ending in ``.csv`` in any case.  A missing
    folder raises instead of giving an empty result.
    """
    reader = spark.read.format("binaryFile")
    if admitted_only:
        reader = reader.option("pathGlobFilter", CSV_GLOB)
    files = reader.load(folder)
    return files.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"),
                        "length", "modificationTime")


def _bytes_at_start(content: Column, marks: str) -> Column:
    return F.hex(F.substring(content, 1, len(marks) // 2)) == F.lit(marks)


def text_encoding(content: Column) -> Column:
    """How a file's bytes are encoded: UTF-8, UTF-16LE, UTF-16BE or ISO-8859-1.

    UTF-16 is known by its byte-order mark, if the bytes are whole and valid up to the
    end; bytes that are neither that nor UTF-8 are read as ISO-8859-1, which takes any.
    """
    def valid(unit: str, high: str, low: str) -> Column:
        return F.hex(content).rlike(f"^(?:{unit}|{high}{low})*+$")

    return (F.when(F.is_valid_utf8(content.cast("string")), F.lit(UTF8))
            .when(_bytes_at_start(content, "FFFE") & valid("..(?:[^D].|D[0-7])", "..D[89AB]", "..D[C-F]"), F.lit("UTF-16LE"))
            .when(_bytes_at_start(content, "FEFF") & valid("(?:[^D].|D[0-7])..", "D[89AB]..", "D[C-F].."), F.lit("UTF-16BE"))
            .otherwise(F.lit("ISO-8859-1")))


def _decoded(content: Column, encoding: Column) -> Column:
    """The text of ``content`` without a byte-order mark."""
    text = F.when(encoding == UTF8, content.cast("string"))
    for other in ("UTF-16LE", "UTF-16BE", "ISO-8859-1"):
        text = text.when(encoding == other, F.decode(content, other))
    return F.regexp_replace(text, "^\\uFEFF", "")


def record_fields(record: Column) -> Column:
    """The fields of one record as written; a blank line has none."""
    # Led by a comma, so that every match has a character, empty fields included.
    written = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f"\\G,({_FIELD})"), F.lit(1))

    def unquoted(f: Column) -> Column:
        return F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))

    values = F.transform(written, lambda f: F.when(f.startswith('"'), unquoted(f)).when(f != "", f))
    return F.when(record.rlike("^[\\r\\n]*$"), F.array().cast("array<string>")).otherwise(values)


def parse_uploads(files: DataFrame, key: str = "path", any_encoding: bool = False) -> DataFrame:
    """Parse files (``key``, ``content``) into records.

    Columns: the key, line_no (0 for the file's status row), fields, status, has_cr,
    has_bom, encoding.  With ``any_encoding``, files in other encodings than UTF-8 are
    decoded (see :func:`text_encoding`) instead of refused.
    """
    content = F.coalesce("content", F.lit(b""))
    encoding = F.col("encoding")
    readable = F.lit(True) if any_encoding else encoding == UTF8
    files = (files.select(key, content.alias("content")).withColumn("encoding", text_encoding(F.col("content")))
             .select(key, "encoding", F.when(readable, _decoded(F.col("content"), encoding)).alias("text"),
                     F.col("content").cast("string").contains("\r").alias("has_cr"),
                     _bytes_at_start(F.col("content"), "EFBBBF").alias("has_bom"))
             .withColumn("records", F.regexp_extract_all("text", F.lit(_RECORD), F.lit(0))))
    # Matching stops at a quote that is never closed or has text behind it.
    whole = F.aggregate("records", F.lit(0), lambda n, r: n + F.length(r)) == F.length("text")
    rows = F.transform(F.slice("records", F.lit(2), F.size("records")), record_fields)
    files = (files.withColumn("rows", F.when(whole, rows))
             .withColumn("status", F.when(F.col("text").isNull(), F.lit(INVALID_UTF8))
                         .when(F.col("rows").isNull(), F.lit(UNCLOSED_QUOTE))
                         .when(F.exists("rows", lambda r: ~F.size(r).isin(0, 3)), F.lit(FIELD_COUNT))
                         .otherwise(F.lit(OK))))
    # The header's place, 0, is taken by the status row.
    none = F.array(F.lit(None).cast("array<string>"))
    lines = F.concat(none, F.coalesce("rows", F.array().cast("array<array<string>>")))
    return files.select(key, F.posexplode(lines).alias("line_no", "fields"), "status", "has_cr", "has_bom", "encoding")


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every admitted CSV file in ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", CSV_GLOB).load(folder)
    return parse_uploads(files)


def scan_csv(parsed: DataFrame, key: str = "path") -> DataFrame:
    """Records of the files that parsed cleanly, by position.

    Columns: the key, line_no, name, sku, description.  Blank records are
    skipped; files that failed give no rows.
    """
    rec = parsed.filter((F.col("line_no") > 0) & (F.col("status") == OK)
                        & (F.size("fields") == 3))
    return rec.select(key, "line_no",
                      F.col("fields")[0].alias("name"), F.col("fields")[1].alias("sku"),
                      F.col("fields")[2].alias("description"))


def file_outcomes(parsed: DataFrame, listing: DataFrame | None = None, key: str = "path") -> DataFrame:
    """One row per file: key, status, has_cr, has_bom, encoding, records (non-blank).

    File scans skip zero-byte files; pass ``listing`` (with the key column, see
    :func:`list_folder`) to report those as clean files without records.
    """
    outcomes = parsed.groupBy(key, "status", "has_cr", "has_bom", "encoding").agg(
        F.count_if((F.col("line_no") > 0) & (F.size("fields") > 0)).alias("records"))
    if listing is None:
        return outcomes
    clean = {"status": OK, "has_cr": False, "has_bom": False, "encoding": UTF8, "records": 0}
    return listing.select(key).join(outcomes, key, "left").fillna(clean)


def ingest(files: DataFrame, report_path: str, key: str = "path") -> DataFrame:
    """The records of all clean files; what became of each file is written to ``report_path``."""
    parsed = materialize(parse_uploads(files, key))
    file_outcomes(parsed, key=key).write.parquet(report_path)
    return scan_csv(parsed, key)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Admitted files of ``folder``, zero-byte ones included: path, length, mtime.

    Listing happens on the driver through the Hadoop FileSystem API, as
    Spark's own file index does; a missing folder raises.
    """
    rows = hadoopfs.list_files(spark, folder, CSV_GLOB)
    return spark.createDataFrame(rows, "path string, length long, mtime_ms long")


def as_feed_rows(parsed: DataFrame, upload_ids: DataFrame) -> DataFrame:
    """Parsed records as ``upload_id, line_no, fields`` for the import operators.

    ``upload_ids`` maps ``path`` to ``upload_id``.  Files that failed to
    decode or parse get one record of width 0 and 1 so that the import
    refuses them like a file with a wrong field count.
    """
    rec = parsed.filter(F.col("line_no") > 0).select("path", "line_no", "fields")
    broken = parsed.filter((F.col("line_no") == 0)
                           & F.col("status").isin(INVALID_UTF8, UNCLOSED_QUOTE)).select(
        "path", F.lit(1).alias("line_no"), F.array(F.lit(None).cast("string")).alias("fields"))
    return rec.unionByName(broken).join(upload_ids, "path").select("upload_id", "line_no", "fields")
