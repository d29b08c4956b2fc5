"""Whole-table jobs over the corpus tables of one root folder: documents, benchmark, labels, pages and embeddings.

Each function takes a session and the folder and returns one row for each
document, page, vector or packed piece, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import (
    decontaminate,
    embedding_duplicates,
    filter_audit,
    language,
    main_text,
    packing,
    personal_data,
    repeated_passages,
    sampling,
    secret_scan,
    sharding,
    simhash,
    target_sampling,
    toxicity,
)

TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that occur in benchmark items, and which items."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, _table(spark, root, "benchmark"))
    leaks = F.col("leaks")
    hit = F.aggregate(leaks["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        leaks["n_words"].alias("n_words"),
        hit.alias("n_hit"),
        F.size(leaks["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", leaks["items"]), 256).alias("items_sha256"),
        (F.size(leaks["spans"]) > 0).alias("contaminated"),
    )


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document."""
    text = F.coalesce("text", F.lit(""))
    found = _table(spark, root, "documents").select(
        "doc_id", secret_scan.shaped_spans(text).alias("shaped"), secret_scan.entropy_spans(text).alias("entropy")
    )
    return found.select(
        "doc_id",
        *(_of_kind(F.col("shaped"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_joined(F.col("shaped")), 256).alias("base_sha256"),
        _joined(secret_scan.secret_spans(F.col("shaped"), F.col("entropy"))).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document."""
    found = _table(spark, root, "documents").select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))
    kinds = ("email", "ip", "card", "phone")
    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(_of_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    trees = language.learn_contexts(docs.where(~sampling.held_out("doc_id")))
    found = docs.select(
        "doc_id",
        sampling.held_out("doc_id").alias("held_out"),
        language.predicted_language(spark, F.col("text"), trees).alias("found"),
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, root, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """How many vectors of its label each vector links with, and the group it belongs to."""
    found = embedding_duplicates.link_vectors(_table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it belongs to."""
    found = simhash.near_duplicate_groups(_table(spark, root, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").where(~sampling.held_out("doc_id"))
    scored = docs.select(
        "doc_id",
        sampling.held_out("doc_id").alias("held_out"),
        toxicity.toxicity(spark, F.col("text"), toxicity.learn_toxicity(docs, labels)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECTED).cast("int"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages that occur earlier."""
    found = repeated_passages.remove_repeats(_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from each source, in every order they could run in."""
    return filter_audit.audit_filters(_table(spark, root, "documents"), _table(spark, root, "labels"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """How much each document reads like the benchmark, and the tenth drawn by it."""
    found = target_sampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of each document; shards are nearly equal in bytes and no text is in two."""
    found = sharding.assign_shards(_table(spark, root, "documents"))
    law = F.lit("bytes").alias("law")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
