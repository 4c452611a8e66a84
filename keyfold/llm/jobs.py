"""Jobs over a folder of tables: each reads it, applies one operator and reports.

The reports carry ids, counts and digests, so that two runs are easily compared; the
operators themselves return the texts, spans and groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import (decontaminate, host_quality, line_dedup, mixing, near_duplicates,
                         page_text, ranked_search, repeated_passages, secret_scan, sharding, toxicity,
                         url_filter, vector_codes)
from keyfold.llm.text import real_id


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.mix_summary(_table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule counts of each document and whether it and its source are good enough."""
    return host_quality.judge_quality(_table(spark, base_dir, "documents")).drop("host_rejected")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels is held out."""
    labels = toxicity.training_labels(_table(spark, base_dir, "labels"))
    scores = toxicity.score_toxicity(_table(spark, base_dir, "documents"), labels)
    return scores.select(real_id().alias("doc_id"), "score").select(
        "doc_id", F.coalesce(toxicity.held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its characters."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def line_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped from each document because an earlier one has them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that belong to a benchmark passage, and the items."""
    found = decontaminate.find_benchmark_text(
        _table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passwords, keys and tokens in each document, with their places."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    base = len(secret_scan.BASE_RULES)

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return secret_scan.find_secrets(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        _sha256(places(F.filter("secrets", lambda s: s["kind"] < base))).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates of each document and its number of links."""
    return near_duplicates.group_near_duplicates(_table(spark, base_dir, "documents"))


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the passage."""
    return repeated_passages.remove_repeated_passages(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, base_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of each document and its place there; shards have nearly equal bytes."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    rows = sharding.assign_shards(docs).select(
        "doc_id", sharding.row_size(F.col("text")).alias("size"),
        sharding.text_checksum(F.col("text")).alias("text_crc32"), "shard")
    return sharding.number_slots(rows, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return ranked_search.rank_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short codes of the embeddings, and the squared error of each row and each label."""
    coded = vector_codes.encode_vectors(_table(spark, base_dir, "embeddings"), keep=("label",))
    by_label = coded.rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.rows.join(by_label, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(coded.digest()).alias("codebooks_sha256"))
