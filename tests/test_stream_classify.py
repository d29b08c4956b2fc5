"""Streaming classification ends where the batch first-match classification does."""

import os

import pandas as pd
import pytest
from compare import diff, spark_rows
from pyspark.sql import functions as F

from shopledger.operators import classify
from shopledger.plans import reports
from shopledger.sources.tables import SCHEMAS, read_table
from shopledger.streaming.classify_stream import start_classification, stored_categories


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_batch_across_batches_and_restarts(spark, data_dir, scratch_dir, scale):
    src = os.path.join(data_dir, scale)
    landing = os.path.join(scratch_dir, "bank")
    os.makedirs(landing)
    rows = pd.read_parquet(os.path.join(src, "bank_movements.parquet")).sort_values("id")
    parts = 5
    rules = read_table(spark, src, "expense_rules")
    stored_before = read_table(spark, src, "rule_assignments")
    stored_path = os.path.join(scratch_dir, "stored")
    checkpoint = os.path.join(scratch_dir, "checkpoint")

    def land(i):
        chunk = rows.iloc[i * len(rows) // parts : (i + 1) * len(rows) // parts]
        chunk.to_parquet(os.path.join(landing, f"bank_movements_{i:03d}.parquet"), index=False)

    def run():
        start_classification(
            spark, landing, rules, stored_before, stored_path, checkpoint, max_files_per_trigger=1
        ).awaitTermination()

    for i in range(3):
        land(i)
    run()
    for i in range(3, parts):
        land(i)
    run()
    run()
    got = stored_categories(spark, stored_path)
    want = classify.classify_first_match(reports.current_bank(spark, src), rules, stored_before)
    assert got.count() == got.select("transaction_id").distinct().count()
    assert diff(spark_rows(got), spark_rows(want)) is None


def test_tables_stored_as_folders_of_part_files_are_read(spark, data_dir, scratch_dir):
    from shopledger.plans import jobs

    source = os.path.join(data_dir, "sf0.001")
    folder = f"{scratch_dir}/parts"
    for name in ("bank_movements", "expense_rules", "rule_assignments"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    single = {r["transaction_id"]: r["category"] for r in jobs.stream_classify_debits(spark, source).collect()}
    assert single
    assert {r["transaction_id"]: r["category"] for r in jobs.stream_classify_debits(spark, folder).collect()} == single


def test_a_debit_left_over_is_classified_once_a_rule_matches(spark, scratch_dir):
    # Rows and rules are made up for this test.
    landing, stored_path = os.path.join(scratch_dir, "bank"), os.path.join(scratch_dir, "stored")
    rule = "id bigint, description_pattern string, category string, priority int"
    nothing_stored = spark.createDataFrame([], "transaction_id bigint, category string")

    def land_and_run(number, description, rules):
        row = f"{number}L id, 1L account_id, date'2024-01-01' transaction_date, -5.00 amount, '{description}' description, 'debit' transaction_type"
        frame = spark.sql(f"select {row}")
        fields = SCHEMAS["bank_movements"].fields
        columns = [(F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
        frame.select(columns).write.parquet(f"{landing}/bank_movements_{number}.parquet")
        rules = spark.createDataFrame(rules, rule)
        start_classification(
            spark, landing, rules, nothing_stored, stored_path, os.path.join(scratch_dir, "checkpoint")
        ).awaitTermination()
        return sorted(tuple(r) for r in stored_categories(spark, stored_path).collect())

    water, power = (1, "water", "Utilities", 1), (2, "power", "Energy", 1)
    assert land_and_run(1, "POWER BILL", [water]) == []
    assert land_and_run(2, "WATER BILL", [water, power]) == [(1, "Energy"), (2, "Utilities")]
    assert land_and_run(3, "RENT", [water, power]) == [(1, "Energy"), (2, "Utilities")]


@pytest.mark.parametrize("batches", [[[1, 2, 3]], [[1], [2, 3]], [[1, 2], [3]], [[1], [2], [3]]])
def test_the_first_matching_row_decides_in_any_split(spark, scratch_dir, batches):
    # Rows and rules are made up for this test. All rows have one bank key; the first is a credit.
    texts = {1: ("pão", "credit"), 2: ("PÃO", "debit"), 3: ("PAO", "debit")}
    rules = spark.createDataFrame([(1, "pao", "Plain"), (2, "pão", "Accented")], "id bigint, description_pattern string, category string")
    nothing_stored = spark.createDataFrame([], "transaction_id bigint, category string")
    landing, stored_path = os.path.join(scratch_dir, "bank"), os.path.join(scratch_dir, "stored")
    for at, batch in enumerate(batches):
        rows = [(i, 1, None, None, texts[i][0], None, texts[i][1], None, None) for i in batch]
        spark.createDataFrame(rows, SCHEMAS["bank_movements"]).write.parquet(f"{landing}/bank_movements_{at}.parquet")
        start_classification(spark, landing, rules, nothing_stored, stored_path, f"{scratch_dir}/checkpoint").awaitTermination()
    assert [tuple(r) for r in stored_categories(spark, stored_path).collect()] == [(1, "Accented")]
