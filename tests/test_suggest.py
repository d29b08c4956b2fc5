"""Suggested categories predict held-out stored categories far better than always guessing the commonest."""

import os
from datetime import date

from pyspark.sql import functions as F

from shopledger.operators import classify, suggest
from shopledger.plans import reports


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    bank = reports.current_bank(spark, root)
    stored = classify.classified_debits(reports._assignments(spark, root), bank).filter(F.col("category").isNotNull())
    fold = F.pmod(F.xxhash64("transaction_id"), F.lit(5))
    train, held = stored.filter(fold != 0), stored.filter(fold == 0)
    counts, cats = suggest.train_word_model(train)
    probe = held.select(F.col("transaction_id").alias("id"), "description", F.col("category").alias("truth"))
    got = suggest.suggest_categories(probe, counts, cats)
    total = held.count()
    right = got.filter(F.col("suggested_category") == F.col("truth")).count()
    commonest = train.groupBy("category").count().orderBy(F.desc("count")).first()["category"]
    baseline = held.filter(F.col("category") == commonest).count()
    assert right / total > 0.8
    assert right > 2 * baseline
    conf = got.agg(F.min("confidence"), F.max("confidence")).first()
    assert 0 < conf[0] <= conf[1] <= 1.0 + 1e-9


def test_unseen_words_get_no_suggestion(spark):
    # Made-up descriptions for the test.
    stored = spark.createDataFrame(
        [(1, "PAG FATURA LUZ", "Energia"), (2, "PAG FATURA AGUA", "Agua"), (3, "COMPRA PADARIA", "Compras")],
        "transaction_id long, description string, category string",
    )
    counts, cats = suggest.train_word_model(stored)
    probe = spark.createDataFrame([(10, "FATURA LUZ"), (11, "XYZ 123"), (12, None)], "id long, description string")
    got = {r["id"]: r["suggested_category"] for r in suggest.suggest_categories(probe, counts, cats).collect()}
    assert got == {10: "Energia"}


def test_every_debit_without_a_rule_gets_a_suggestion(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    best = classify.classify_best_match(reports.current_bank(spark, root), reports._rules(spark, root))
    want = {r["id"] for r in best.filter(F.col("category") == "Unclassified").select("id").collect()}
    got = reports.suggest_debit_category(spark, root).collect()
    assert want and len(got) == len(want) and {r["id"] for r in got} == want
    assert all(r["suggested_category"] and 0 < r["confidence"] <= 1 + 1e-9 for r in got)


def test_account_amount_and_day_decide_without_known_words(spark):
    # Made-up debits for the test.
    columns = "transaction_id long, account_id long, transaction_date date, description string, amount double, category string"
    rent = [(i, 1, date(2024, i, 1), "RENDA LOJA", -900.0, "Renda") for i in range(1, 7)]
    bread = [(10 + i, 2, date(2024, i, 17), "COMPRA PADARIA", -12.0, "Compras") for i in range(1, 10)]
    counts, cats = suggest.train_word_model(spark.createDataFrame(rent + bread, columns))
    probe = spark.createDataFrame(
        [(1, 1, date(2025, 1, 1), "CHEQUE 12", -905.0), (2, 2, date(2025, 1, 17), None, -12.5), (3, None, None, "", None)],
        "id long, account_id long, transaction_date date, description string, amount double",
    )
    got = {r["id"]: r["suggested_category"] for r in suggest.suggest_categories(probe, counts, cats).collect()}
    assert got == {1: "Renda", 2: "Compras", 3: "Compras"}
