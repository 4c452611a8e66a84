"""Explicit schemas of the catalog, the webhook table and job outputs."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT_COLUMNS = ["id", "sku", "name", "description", "active"]
LIST_COLUMNS = ["sku", "name", "description", "active", "id"]
WEBHOOK_COLUMNS = ["id", "name", "url", "event", "enabled", "secret", "description"]

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("sku", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("description", T.StringType(), True),
    T.StructField("active", T.BooleanType(), False),
])

WEBHOOKS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("url", T.StringType(), False),
    T.StructField("event", T.StringType(), False),
    T.StructField("enabled", T.BooleanType(), False),
    T.StructField("secret", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
])

# A CSV upload read by position: the loader takes exactly these three columns
# in this order, whatever the header line says.
FEED_CSV = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("sku", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
])

DELIVERY_RESULT = T.StructType([
    T.StructField("delivery_id", T.LongType(), False),
    T.StructField("attempts", T.IntegerType(), False),
    T.StructField("status_code", T.IntegerType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("elapsed", T.DoubleType(), True),
])

PROBE_RESULT = T.StructType([
    T.StructField("probe_id", T.LongType(), False),
    T.StructField("outcome", T.IntegerType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("elapsed", T.DoubleType(), True),
])

IMPORT_REPORT = T.StructType([
    T.StructField("upload_id", T.LongType(), True),
    T.StructField("stored_name", T.StringType(), True),
    T.StructField("seq", T.LongType(), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("reason", T.StringType(), True),
    T.StructField("total", T.LongType(), True),
    T.StructField("updated", T.LongType(), True),
    T.StructField("created", T.LongType(), True),
    T.StructField("error_type", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
])
