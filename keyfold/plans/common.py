"""Shared pieces of the named jobs: tables, default parameters and stores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.schemas import PRODUCTS, WEBHOOKS
from keyfold.session import work_path
from keyfold.sources.tables import VersionedTable, read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def first_upload_id(spark: SparkSession, base_dir: str) -> int:
    """Default upload for single-upload jobs: the smallest id with records."""
    value = table(spark, base_dir, "feed_rows").agg(F.min("upload_id")).first()[0]
    if value is None:
        raise ValueError("feed_rows holds no records")
    return int(value)


def catalog_store(spark: SparkSession, base_dir: str) -> VersionedTable:
    """A fresh catalog store whose first version is ``products`` as given."""
    store = VersionedTable(spark, work_path(spark, "catalog"), PRODUCTS)
    store.register(os.path.join(base_dir, "products.parquet"), job="products")
    return store


def webhook_store(spark: SparkSession, base_dir: str) -> VersionedTable:
    """A fresh webhook store whose first version is ``webhooks`` as given."""
    store = VersionedTable(spark, work_path(spark, "webhooks"), WEBHOOKS)
    store.register(os.path.join(base_dir, "webhooks.parquet"), job="webhooks")
    return store
