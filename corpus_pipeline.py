"""Turn a document table into packed training sequences.

Toxic documents go, one document of each group of near copies stays, benchmark
passages are cut out, personal data is masked, and the rest is packed. Each stage
takes a session, the documents that the stage before it kept, and the folder with
the tables ``labels`` and ``benchmark``. Stages keep all columns of the documents;
``n_chars`` follows the text. Empty tables pass through every stage.

``TOKENIZER_DIR`` names the folder with the tokenizer.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopledger.llm import decontaminate, packing, personal_data, simhash, toxicity
from shopledger.llm.queries import TOKENIZER


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _recounted(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the limit, learned from the labelled ones. Documents without text stay."""
    model = toxicity.learn_toxicity(docs, _table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(spark, F.col("text"), model) < toxicity.REJECTED)


def _with_row_id(docs: DataFrame) -> DataFrame:
    """The documents with ``__id``: their id, or a larger number of its own for every further text under one id."""
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.groupBy("doc_id").agg(F.min(text).alias("__first"), F.max(text).alias("__last"))
    several = texts.where("__first <> __last").select("doc_id", "__first").checkpoint()
    if several.isEmpty():
        return docs.withColumn("__id", F.col("doc_id"))
    own = F.xxhash64("doc_id", text).bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    further = F.coalesce(F.col("__first") != text, F.lit(False))
    return docs.join(several, "doc_id", "left").withColumn("__id", F.when(further, own).otherwise(F.col("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group.

    Of rows with the same id and text one stays; different texts under one id are documents of their own.
    Rows without an id stay.
    """
    named = _with_row_id(docs.where("doc_id is not null"))
    groups = simhash.near_duplicate_groups(named, id_col="__id")
    first = groups.where("__id = component_id").select("__id").distinct()
    once = F.row_number().over(Window.partitionBy("__id").orderBy("__id"))
    kept = named.join(first, "__id", "left_semi").withColumn("__row", once).where("__row = 1")
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages they share with benchmark items."""
    return _recounted(decontaminate.remove_leaks(docs, _table(spark, sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _recounted(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, cut and placed in sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the checkpoint folder and read again.

    Only a session on one machine may leave that folder unset; it gets a temporary one.
    """
    if not spark.sparkContext.getCheckpointDir():
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    docs = _table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
