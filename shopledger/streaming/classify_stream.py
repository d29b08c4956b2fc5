"""Continuous first-match classification of debits as bank rows arrive.

Bank rows are read as a file stream, in id order. Rows of one bank key are one debit. Each row is matched
on its own description as it arrives, and the state store keeps for each key its lowest id, the
category of its earliest matching row, and the descriptions no rule matched. So the category that a debit gets
does not depend on how its rows are split into batches.

A micro-batch stores the categories of debits that have none yet. Unmatched descriptions wait in a log and
are matched again in every later batch, since a restarted job may bring new rules; of several that match
then, the one that arrived first counts. A debit is stored at most once, also when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.text import fold_key
from shopledger.operators import classify
from shopledger.sources.tables import SCHEMAS
from shopledger.streaming.arrivals import read_log

KEY = ["account_id", "transaction_date", "amount", "_desc_key"]

STORED = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("classified_at", T.TimestampType()),
    ]
)

WAITING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)


def matched_debits_stream(bank_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """For every bank key that a micro-batch touches, what all its rows so far say about it.

    ``id`` is its lowest id, ``first`` the row id and category of its earliest debit row that a rule
    matches (null if none), and ``unmatched`` the distinct debit descriptions that no rule matched.
    """
    rows = classify.with_first_match(bank_rows, rules, "rule").withColumn("_desc_key", fold_key(F.col("description")))
    debit = F.col("transaction_type") == "debit"
    found = F.struct(F.col("id").alias("row_id"), F.col("rule.category").alias("category"))
    return rows.groupBy(*KEY).agg(
        F.min("id").alias("id"),
        F.min(F.when(debit & F.col("rule").isNotNull(), found)).alias("first"),
        F.collect_set(F.when(debit & F.col("rule").isNull(), F.coalesce("description", F.lit("")))).alias("unmatched"),
    ).select("id", "first", "unmatched")


def store_new_categories(
    spark: SparkSession, changed: DataFrame, rules: DataFrame, stored_before: DataFrame, stored_path: str, batch: int
) -> None:
    """Store the category of every debit that has none yet: newly matched ones, and waiting ones that a rule now matches."""
    waiting_path = f"{stored_path.rstrip('/')}-waiting"
    stored = stored_before.select(F.col("transaction_id").alias("id")).unionByName(
        read_log(spark, stored_path, STORED).select(F.col("transaction_id").alias("id"))
    )
    open_keys = changed.join(stored, "id", "left_anti").persist()
    matched = open_keys.filter(F.col("first").isNotNull()).select("id", F.lit(batch).cast("bigint").alias("batch"), "first.category")
    waiting = read_log(spark, waiting_path, WAITING).filter(F.col("batch") < batch).join(stored, "id", "left_anti")
    retried = classify.with_first_match(waiting, rules, "rule").filter(F.col("rule").isNotNull())
    new = (
        matched.unionByName(retried.select("id", "batch", "rule.category"))
        .groupBy("id")
        .agg(F.min(F.struct("batch", "category")).alias("first"))
        .select(F.col("id").alias("transaction_id"), "first.category", F.current_timestamp().alias("classified_at"))
    )
    # The log is written first: a batch that fails after it is repeated, and a repeated entry changes nothing.
    left = open_keys.filter(F.col("first").isNull()).select("id", F.explode("unmatched").alias("description"))
    left.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(waiting_path)
    new.write.mode("append").parquet(stored_path)
    open_keys.unpersist()


def start_classification(
    spark: SparkSession,
    bank_dir: str,
    rules: DataFrame,
    stored_before: DataFrame,
    stored_path: str,
    checkpoint: str,
    glob: str = "bank_movements*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the classification stream over the bank files, or folders of part files, landing in ``bank_dir``."""
    reader = spark.readStream.schema(SCHEMAS["bank_movements"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changed = matched_debits_stream(reader.parquet(f"{bank_dir.rstrip('/')}/{glob}"), rules)

    def run(batch: DataFrame, batch_id: int) -> None:
        store_new_categories(spark, batch, rules, stored_before, stored_path, batch_id)

    writer = changed.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).outputMode("update")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_categories(spark: SparkSession, stored_path: str) -> DataFrame:
    return read_log(spark, stored_path, STORED).select("transaction_id", "category")
