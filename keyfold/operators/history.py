"""What imports did to products over time: every state, and edits they overwrote."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyfold.functions import catalog_key, is_blank, trim_edges
from keyfold.operators.ids import likely_rows, materialize
from keyfold.operators.imports import arrival_order, run_imports
from keyfold.operators.mutate import distinct_requests

VALUES = ["sku", "name", "description"]


def product_history(catalog: DataFrame, uploads: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Every state of every product while all uploads are imported in arrival order.

    Columns: id, version (from 1), sku, name, description, active, upload_id and
    valid_from (the upload that wrote the state and its arrival, NULL for the catalog as
    given), valid_to (the next state's valid_from, NULL for the last).  An import that
    repeats a product's values starts no version.

    The feed is moved once, by key, and each product's states are compared in order there:
    at most one for each upload.
    """
    run = run_imports(catalog, arrival_order(uploads), feed_rows)
    arrivals = uploads.select("upload_id", F.col("uploaded_at").alias("valid_from"))
    made = run.created.select("key", F.col("id").alias("_made"))
    # The catalog's rows come first, as if an upload before all others had written them.
    given = (catalog.select(catalog_key("sku").alias("key"), F.struct("id", "active", *VALUES).alias("owner"))
             .groupBy("key").agg(F.collect_list("owner").alias("owners")).withColumn("seq", F.lit(0).cast("long")))
    rows = run.records.unionByName(given, allowMissingColumns=True).repartition("key")
    states = (rows.groupBy("key", "seq").agg(F.min(F.struct("line_no", *VALUES, "upload_id", "owners")).alias("s"))
              .withColumn("owners", F.first("s.owners").over(Window.partitionBy("key").orderBy("seq")))
              .select("key", "seq", "s.upload_id", *[f"s.{v}" for v in VALUES], F.explode_outer("owners").alias("owner")))
    states = states.select("key", "seq", "upload_id", "owner.id", "owner.active", *[
        F.when(F.col("seq") == 0, F.col(f"owner.{v}")).otherwise(F.col(v)).alias(v) for v in VALUES])
    by_time = Window.partitionBy("key", "id").orderBy("seq")
    values = F.struct(*VALUES)
    changes = (states.withColumn("_before", F.lag(values).over(by_time)).filter(~F.col("_before").eqNullSafe(values))
               .join(arrivals, "upload_id", "left"))
    return (changes.withColumns({"version": F.row_number().over(by_time).cast("long"), "valid_to": F.lead("valid_from").over(by_time)})
            .join(made, "key", "left")
            .select(F.coalesce("id", "_made").alias("id"), "version", *VALUES,
                    F.coalesce("active", F.lit(True)).alias("active"), "upload_id", "valid_from", "valid_to"))


def edits_lost_to_imports(catalog: DataFrame, uploads: DataFrame, feed_rows: DataFrame,
                          requests: DataFrame) -> DataFrame:
    """Products whose latest manual edit a later import overwrote, even with equal values.

    Columns: id, request_id (the edit), upload_id and uploaded_at (the first import after
    it that holds the product), name and description (that import's).  An edit is an
    ``update`` or ``save`` by id that sets a name or description; saves with a blank
    name are refused and count for nothing, like uploads that fail.
    """
    refused = (F.col("action") == "save") & is_blank(trim_edges("name"))
    edits = distinct_requests(requests).filter(
        F.col("action").isin("update", "save") & ~refused
        & (F.col("name").isNotNull() | F.col("description").isNotNull()))
    latest = edits.groupBy(F.col("product_id").alias("id")).agg(
        F.max(F.struct("request_id", "requested_at")).alias("edit"))
    edited = latest.join(catalog.select("id", catalog_key("sku").alias("key")), "id").select(
        "id", "key", "edit.request_id", "edit.requested_at")
    records = run_imports(catalog, arrival_order(uploads), feed_rows).records
    # Keys and times tell which record overwrote an edit; only that record's texts are moved.
    writes = records.select("upload_id", "line_no", "key").join(uploads.select("upload_id", "uploaded_at"), "upload_id")
    # A key has one edit, so each import's record meets at most one row.
    later = materialize(edited).join(writes, "key").filter(F.col("uploaded_at") > F.col("requested_at"))
    first = materialize(later.groupBy("id", "request_id").agg(
        F.min(F.struct("uploaded_at", "upload_id", "line_no", "key")).alias("lost")).select("id", "request_id", "lost.*"))
    record = ["upload_id", "line_no", "key"]
    texts = likely_rows(records, first, record).select(*[F.col(c).alias(f"_{c}") for c in record], "name", "description")
    found = first.join(texts, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in record]))
    return (found.groupBy("id", "request_id", "upload_id", "uploaded_at").agg(F.min(F.struct("name", "description")).alias("lost"))
            .select("id", "request_id", "upload_id", "uploaded_at", "lost.name", "lost.description"))
