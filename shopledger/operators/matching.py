"""One-to-one matching of till sales with bank credits, and its companion reports.

Within an account, a day and an exact amount, the k-th sale (in id order) pairs
with the k-th credit (in id order). With exact decimal amounts that greedy rule
is a grouping on ``(account, date, amount, k)``, so matching is a rank and an
aggregation instead of a per-day nested loop. Ranks are worked out in blocks of ids, so a day
of one account that holds much of the table is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.config import TOTAL
from shopledger.operators.ranks import ranked

_KEY = ["account_id", "date", "amount"]


def bank_credits(bank: DataFrame) -> DataFrame:
    """Current credits keyed by value date."""
    return bank.filter(F.col("transaction_type") == "credit").select(
        F.col("id").alias("bank_id"), "account_id", F.col("transaction_date").alias("date"), "amount"
    )


def reconcile(sales: DataFrame, bank: DataFrame) -> DataFrame:
    """Every sale and every credit, paired where they match, in one frame.

    One row per (account, date, amount, k): the k-th sale (in id order) of that
    account, date and exact amount with the k-th credit of the same group, or
    either alone. Credits without a value date never pair.
    """
    s = sales.select("account_id", F.col("sale_date").alias("date"), "amount", F.lit(False).alias("credit"), "id")
    c = bank_credits(bank).select(*_KEY, F.lit(True).alias("credit"), F.col("bank_id").alias("id"))
    return (
        ranked(s.unionByName(c), [*_KEY, "credit"], "id", "k")
        .groupBy(*_KEY, "k")
        .agg(F.max(F.when(~F.col("credit"), F.col("id"))).alias("sale_id"), F.max(F.when(F.col("credit"), F.col("id"))).alias("bank_id"))
    )


def _with_sale_day(pairs: DataFrame, sales: DataFrame) -> DataFrame:
    """The pairs with ``sale_day``: whether their account has any sale on their date."""
    days = sales.select("account_id", F.col("sale_date").alias("date"), F.lit(True).alias("sale_day")).distinct()
    return pairs.join(days, ["account_id", "date"], "left").withColumn("sale_day", F.coalesce("sale_day", F.lit(False)))


def match_sales_to_credits(sales: DataFrame, bank: DataFrame) -> DataFrame:
    """Pairs of a sale and an unused credit with the same account, date and amount."""
    return reconcile(sales, bank).filter(F.col("sale_id").isNotNull() & F.col("bank_id").isNotNull()).select(
        "sale_id", "bank_id", "account_id", "date", "amount"
    )


def _left_over(own: DataFrame, other: DataFrame) -> DataFrame:
    """The rows of ``own`` that find no partner in ``other``; both hold an id and the matching key.

    Counts per key settle most rows. Only keys that both sides hold, ``own`` more often, need ranks.
    Rows with a null in their key have no partner.
    """
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in _KEY])
    keyed = own.filter(whole)
    counts = (
        keyed.select(*_KEY, F.lit(1).alias("_own"))
        .unionByName(other.filter(whole).select(*_KEY, F.lit(0).alias("_own")))
        .groupBy(*_KEY)
        .agg(F.sum("_own").alias("_own"), F.count(F.lit(1)).alias("_all"))
    )
    rows = keyed.join(counts, _KEY)
    others = F.col("_all") - F.col("_own")
    contested = ranked(rows.filter((others > 0) & (F.col("_own") > others)), _KEY, "id", "k").filter(F.col("k") > others)
    return reduce(
        DataFrame.unionByName, [f.select("id", *_KEY) for f in (own.filter(~whole), rows.filter(others == 0), contested)]
    )


def _sale_keys(sales: DataFrame) -> DataFrame:
    return sales.select("id", "account_id", F.col("sale_date").alias("date"), "amount")


def unmatched_sales(sales: DataFrame, bank: DataFrame) -> DataFrame:
    """Sales left without a credit after matching."""
    left = _left_over(_sale_keys(sales), bank_credits(bank).withColumnRenamed("bank_id", "id"))
    return left.select(F.col("id").alias("sale_id"), *_KEY)


def unmatched_credits(sales: DataFrame, bank: DataFrame) -> DataFrame:
    """Credits left unpaired, only on account-days that have a sale."""
    left = _left_over(bank_credits(bank).withColumnRenamed("bank_id", "id"), _sale_keys(sales))
    return _with_sale_day(left, sales).filter("sale_day").select(F.col("id").alias("bank_id"), *_KEY)


def duplicate_credits(bank: DataFrame) -> DataFrame:
    """Credits after the first (in id order) with the same account, value date and amount (a null date is one group)."""
    credits = bank_credits(bank)
    repeated = credits.groupBy(*_KEY).agg(F.min("bank_id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    repeated = repeated.toDF(*(f"_same_{c}" for c in _KEY), "_first", "_n")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_same_{c}")) for c in _KEY])
    return credits.join(repeated, same & (F.col("bank_id") > F.col("_first"))).select("bank_id", *_KEY)


def reconciliation_counts(sales: DataFrame, bank: DataFrame) -> DataFrame:
    """Per account: unmatched sales, unmatched credits and duplicate credits (0 when none).

    One pass: both sides ranked, paired and counted from the same frame.
    """
    return _with_sale_day(reconcile(sales, bank), sales).groupBy("account_id").agg(
        F.count_if(F.col("bank_id").isNull()).cast("bigint").alias("unmatched_sales"),
        F.count_if(F.col("sale_id").isNull() & F.col("sale_day")).cast("bigint").alias("unmatched_credits"),
        F.count_if(F.col("bank_id").isNotNull() & (F.col("k") > 1)).cast("bigint").alias("duplicate_credits"),
    )


def daily_reconciliation(sales: DataFrame, bank: DataFrame) -> DataFrame:
    """Each sale row against the net bank movement (debits included) of its account and day."""
    net = bank.groupBy("account_id", F.col("transaction_date").alias("date")).agg(
        F.sum("amount").cast(TOTAL).alias("bank")
    )
    s = sales.select(F.col("id").alias("sale_id"), "account_id", F.col("sale_date").alias("date"), F.col("amount").alias("sales"))
    return (
        s.join(net, ["account_id", "date"], "left")
        .select("sale_id", "account_id", "date", "sales", F.coalesce("bank", F.lit(0).cast(TOTAL)).alias("bank"))
        .withColumn("difference", (F.col("sales") - F.col("bank")).cast(TOTAL))
    )


def monthly_reconciliation(sales: DataFrame, bank: DataFrame) -> DataFrame:
    """Monthly till sales against monthly bank credits per account; months without sales are omitted."""
    s = sales.groupBy("account_id", F.date_format("sale_date", "yyyy-MM").alias("month")).agg(
        F.sum("amount").cast(TOTAL).alias("sales_total")
    )
    c = (
        bank_credits(bank)
        .filter(F.col("date").isNotNull())
        .groupBy("account_id", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.sum("amount").cast(TOTAL).alias("bank_total"))
    )
    return (
        s.join(c, ["account_id", "month"], "left")
        .select("account_id", "month", "sales_total", F.coalesce("bank_total", F.lit(0).cast(TOTAL)).alias("bank_total"))
        .withColumn("difference", (F.col("sales_total") - F.col("bank_total")).cast(TOTAL))
    )
