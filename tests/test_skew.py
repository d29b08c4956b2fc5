"""A hot key and a hot account (made up for the test): results stay whole and merges reduce before shuffling."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.operators import ledger, matching, upserts


def _bank(spark, n_copies):
    hot = spark.range(n_copies).select(
        (F.col("id") + 1).alias("id"),
        F.lit(7).cast("long").alias("account_id"),
        F.lit(dt.date(2025, 1, 2)).alias("movement_date"),
        F.lit(dt.date(2025, 1, 2)).alias("transaction_date"),
        F.when(F.col("id") % 2 == 0, F.lit("DEPOSITO")).otherwise(F.lit(" deposito ")).alias("description"),
        F.lit(Decimal("50.00")).cast("decimal(12,2)").alias("amount"),
        F.lit("credit").alias("transaction_type"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )
    spread = spark.range(n_copies).select(
        (F.col("id") + 10 * n_copies).alias("id"),
        F.lit(7).cast("long").alias("account_id"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 700).cast("int")).alias("movement_date"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 700).cast("int")).alias("transaction_date"),
        F.concat(F.lit("COMPRA "), F.col("id").cast("string")).alias("description"),
        (-F.col("id") % 1000 - 1).cast("decimal(12,2)").alias("amount"),
        F.lit("debit").alias("transaction_type"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("timestamp").alias("loaded_at"),
    )
    return hot.unionByName(spread).repartition(16)


def test_hot_key_collapses_to_one_current_row(spark):
    n = 20000
    bank = _bank(spark, n)
    current = upserts.upsert_bank_movements(bank)
    hot = current.filter(F.col("transaction_type") == "credit").collect()
    # The first load keeps the id, the last load (an odd row number) the spelling.
    assert len(hot) == 1 and hot[0]["id"] == 1 and hot[0]["description"] == " deposito "
    assert current.count() == 1 + n
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_hot_account_ledger_and_matching_stay_whole(spark):
    n = 20000
    bank = upserts.upsert_bank_movements(_bank(spark, n))
    sales = spark.createDataFrame(
        [(1, 7, 1, dt.date(2025, 1, 2), "Dinheiro", Decimal("50.00"))] * 1,
        "id long, account_id long, shop_id long, sale_date date, payment_method string, amount decimal(12,2)",
    )
    pairs = matching.match_sales_to_credits(sales, bank).collect()
    assert [(p["sale_id"], p["bank_id"]) for p in pairs] == [(1, 1)]
    cum = ledger.cumulative_difference(sales, bank, dt.date(2024, 1, 1), dt.date(2025, 12, 31))
    assert cum.count() == 731
    last = cum.orderBy(F.desc("date")).first()
    assert last["accumulated"] == Decimal("0.00")


def test_merged_rows_keep_the_spelling_of_descriptions(spark):
    # Made-up spellings: capitals, accents, blanks, a letter whose capital form is longer, and none.
    spellings = ["PAG LUZ", "Pag Água", " PAG GAS ", "straße", "STRASSE 2", "", "ÇA"]
    day = dt.date(2025, 1, 2)
    rows = [(i, 7, day, day, text, Decimal(i), "credit", None, None) for i, text in enumerate(spellings)]
    merged = upserts.upsert_bank_movements(spark.createDataFrame(rows, _bank(spark, 1).schema))
    assert {r["id"]: r["description"] for r in merged.collect()} == dict(enumerate(spellings))
