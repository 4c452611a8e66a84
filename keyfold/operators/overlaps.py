"""For each upload, the earlier upload that shares most products with it.

Listing the pairs of uploads that hold a common product takes far more room than the feed
itself.  Instead, the uploads are cut into blocks by arrival, and each task compares two
blocks: it counts the shared products of one upload at a time with all uploads of the other
block, and keeps only the best.  So no pair is ever written.  The counting still grows
with the number of pairs that share a product, common ones included, but at a few
nanoseconds each; what is moved between tasks grows with the feed times half the number of
blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions import catalog_key
from keyfold.operators.ids import materialize
from keyfold.operators.imports import arrival_order

# Keys held by the uploads of one block, about; two blocks must fit into a task.
BLOCK_KEYS = 4_000_000
# Fewer blocks than this would leave a cluster idle.
LEAST_BLOCKS = 6


def upload_keys(uploads: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Distinct keys of admitted uploads: upload_id, seq (place by arrival), key."""
    keys = (feed_rows.filter(F.size("fields") == 3)
            .select("upload_id", catalog_key(F.col("fields")[1]).alias("key")).filter("key IS NOT NULL").distinct())
    return keys.join(arrival_order(uploads).select("upload_id", "seq"), "upload_id")


def upload_overlaps(uploads: DataFrame, feed_rows: DataFrame, block_keys: int = BLOCK_KEYS) -> DataFrame:
    """Columns: upload_id, keys, earlier_id, shared, share.

    Ties go to the smallest earlier_id; uploads that share nothing with an earlier one
    are left out.
    """
    held = materialize(upload_keys(uploads, feed_rows))
    # Products of a single upload are counted in ``keys`` but cannot be shared.
    common = materialize(held.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1")
                         .select("key", F.monotonically_increasing_id().alias("number")))
    numbered = materialize(held.join(common, "key").groupBy("upload_id", "seq").agg(F.collect_list("number").alias("numbers")))
    size, last = numbered.agg(F.coalesce(F.sum(F.size("numbers")), F.lit(0)), F.coalesce(F.max("seq"), F.lit(1))).first()
    blocks = max(LEAST_BLOCKS, -(-size // block_keys))
    placed = numbered.withColumn("block", F.expr(f"int((seq - 1) * {blocks} div {last})"))
    later = placed.withColumn("other", F.explode(F.sequence(F.lit(0), "block")))
    earlier = (placed.withColumnRenamed("block", "other")
               .withColumn("block", F.explode(F.sequence("other", F.lit(blocks - 1)))))
    best = (later.groupBy("block", "other").cogroup(earlier.groupBy("block", "other"))
            .applyInPandas(_best_partners, "upload_id long, earlier_id long, shared long")
            .groupBy("upload_id").agg(F.max(F.struct("shared", (-F.col("earlier_id")).alias("id"))).alias("best")))
    return (best.join(held.groupBy("upload_id").agg(F.count(F.lit(1)).alias("keys")), "upload_id")
            .select("upload_id", "keys", (-F.col("best.id")).alias("earlier_id"), "best.shared",
                    (F.col("best.shared") / F.col("keys")).alias("share")))


def _best_partners(later: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
    """For each upload of ``later`` the one of ``earlier`` that came before it and shares most."""
    found = []
    if len(later) and len(earlier):
        earlier = earlier.sort_values("upload_id")  # the first of equal counts is the smallest id
        ids, seqs = earlier["upload_id"].to_numpy(), earlier["seq"].to_numpy()
        numbers = np.concatenate(earlier["numbers"].to_list())
        order = np.argsort(numbers, kind="stable")
        holders = np.repeat(np.arange(len(ids)), earlier["numbers"].map(len).to_numpy())[order]
        known, first, count = np.unique(numbers[order], return_index=True, return_counts=True)
        for upload_id, seq, own in zip(later["upload_id"], later["seq"], later["numbers"], strict=True):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            at = at[known[at] == own]
            # The holders of each of the upload's products, one stretch after the other.
            ends = np.cumsum(count[at])
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[at] - ends + count[at], count[at])
            shared = np.bincount(holders[places], minlength=len(ids))
            shared[seqs >= seq] = 0
            top = int(shared.argmax())
            if shared[top]:
                found.append((upload_id, ids[top], shared[top]))
    return pd.DataFrame(found, columns=["upload_id", "earlier_id", "shared"], dtype="int64")
