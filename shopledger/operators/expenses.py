"""Expense and cash-flow reports by category and period.

Inputs are classified debit rows (``classify_*``), stored categories joined to
their bank rows (``classified_debits``) or current bank rows. Every report is a
partial-plus-final aggregation keyed by account; windows run only over the
aggregated rows of one account (months or categories), never over raw rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.config import TOTAL
from shopledger.functions.dates import in_range, month_label, period_start
from shopledger.sources.tables import materialize


def _zero() -> Column:
    return F.lit(0).cast(TOTAL)


def _total(c: Column) -> Column:
    return c.cast(TOTAL)


def _share(part: Column, whole: Column) -> Column:
    """Percentage as a double; 0 when the whole is 0."""
    return F.when(whole == 0, F.lit(0.0)).otherwise(100.0 * part.cast("double") / whole.cast("double"))


def band_category_share(percent: Column) -> Column:
    """Share band of an expense category: ``high`` from 50 %, ``medium`` from 25 %, else ``low``."""
    return F.when(percent >= 50, "high").when(percent >= 25, "medium").otherwise("low")


def serialize_report(df: DataFrame, money_cols=()) -> DataFrame:
    """Report rows as JSON text, one object per row; ``money_cols`` also get a ``1,234.50`` display copy."""
    shown = df
    for c in money_cols:
        shown = shown.withColumn(f"{c}_display", F.format_number(F.col(c).cast("double"), 2))
    return shown.select(F.to_json(F.struct(*shown.columns)).alias("json"))


def monthly_category_sums(classified: DataFrame) -> DataFrame:
    """Classified debits added up per account, category and month, dated on its first day, for reports that need no finer rows."""
    month = F.trunc("transaction_date", "month").alias("transaction_date")
    return classified.groupBy("account_id", "category", month).agg(_total(F.sum("amount")).alias("amount"))


def debit_summary_by_category(classified: DataFrame) -> DataFrame:
    """Signed total per account and stored category (a null category is its own group)."""
    return classified.groupBy("account_id", "category").agg(_total(F.sum("amount")).alias("total"))


def expense_category_share(best: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Count, absolute total, share, band and rank per account and best-match category."""
    rows = best.filter(in_range(F.col("transaction_date"), start, end))
    agg = rows.groupBy("account_id", "category").agg(
        F.count(F.lit(1)).alias("tx_count"), _total(F.sum(F.abs("amount"))).alias("total_amount")
    )
    acct = Window.partitionBy("account_id")
    out = (
        agg.withColumn("total_expenses", _total(F.sum("total_amount").over(acct)))
        .withColumn("total_tx", F.sum("tx_count").over(acct).cast("bigint"))
        .withColumn("percent", _share(F.col("total_amount"), F.col("total_expenses")))
        .withColumn("band", band_category_share(F.col("percent")))
        .withColumn(
            "position",
            F.row_number().over(acct.orderBy(F.col("total_amount").desc(), F.col("category").asc())),
        )
    )
    return out.select(
        "account_id", "category", "tx_count", "total_amount", "percent", "band", "total_expenses", "total_tx", "position"
    )


def expense_category_drilldown(all_matches: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Count and signed total per account and category, counting every matching rule."""
    rows = all_matches.filter(in_range(F.col("transaction_date"), start, end))
    agg = rows.groupBy("account_id", "category").agg(
        F.count(F.lit(1)).alias("tx_count"), _total(F.sum("amount")).alias("total_amount")
    )
    acct = Window.partitionBy("account_id")
    return agg.select(
        "account_id",
        "category",
        "tx_count",
        "total_amount",
        _share(F.col("total_amount"), F.sum("total_amount").over(acct)).alias("percent"),
        F.row_number().over(acct.orderBy(F.col("total_amount").desc(), F.col("category").asc())).alias("position"),
    )


def monthly_bank_flow(bank: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Absolute debits, all credits and their net per account and ``yyyy-MM`` month."""
    rows = bank.filter(in_range(F.col("transaction_date"), start, end))
    agg = rows.groupBy("account_id", month_label(F.col("transaction_date")).alias("period")).agg(
        _total(F.coalesce(F.sum(F.when(F.col("transaction_type") == "debit", F.abs("amount"))), _zero())).alias("expenses"),
        _total(F.coalesce(F.sum(F.when(F.col("transaction_type") == "credit", F.col("amount"))), _zero())).alias("sales"),
    )
    return agg.withColumn("net", _total(F.col("sales") - F.col("expenses")))


def category_evolution(
    all_matches: DataFrame, categories: Sequence[str], start: _dt.date, end: _dt.date, view: str = "monthly"
) -> DataFrame:
    """Absolute spending per account, period and chosen category (every matching rule counts)."""
    rows = all_matches.filter(in_range(F.col("transaction_date"), start, end) & F.col("category").isin(list(categories)))
    return rows.groupBy(
        "account_id", period_start(F.col("transaction_date"), view).alias("period"), "category"
    ).agg(_total(F.sum(F.abs("amount"))).alias("total"))


def category_series(
    evolution: DataFrame, accounts: DataFrame, categories: Sequence[str]
) -> DataFrame:
    """One chart series per account and requested category: aligned period and total arrays.

    The per-series arrays hold one entry per period, so a group is bounded by
    the number of periods, not by the number of transactions.
    """
    series = evolution.groupBy("account_id", F.col("category").alias("name")).agg(
        F.sort_array(F.collect_list(F.struct("period", "total"))).alias("pts")
    )
    wanted = accounts.select(
        "account_id",
        F.posexplode(F.array(*[F.lit(c) for c in categories]) if categories else F.array().cast("array<string>")).alias(
            "pos", "name"
        ),
    )
    out = wanted.join(series, ["account_id", "name"], "left")
    empty_pts = F.array().cast("array<struct<period:date,total:decimal(22,2)>>")
    pts = F.coalesce(F.col("pts"), empty_pts)
    return out.select(
        "account_id",
        "name",
        (F.col("pos") + 1).cast("int").alias("list_position"),
        F.transform(pts, lambda p: F.date_format(p["period"], "yyyy-MM-dd")).alias("x"),
        F.transform(pts, lambda p: p["total"]).alias("y"),
    )


def monthly_debits(bank: DataFrame) -> DataFrame:
    """Absolute debit total per account and ``yyyy-MM`` month."""
    rows = bank.filter((F.col("transaction_type") == "debit") & F.col("transaction_date").isNotNull())
    return rows.groupBy("account_id", month_label(F.col("transaction_date")).alias("month")).agg(
        _total(F.abs(F.sum("amount"))).alias("total")
    )


def category_month_pivot(classified: DataFrame) -> DataFrame:
    """Month by category matrix of signed stored-category totals per account, zeros filled, long form.

    The grid of an account pairs its months with its categories, as its result does; the sums are joined to it by cell.
    """
    rows = classified.filter(F.col("category").isNotNull() & F.col("transaction_date").isNotNull()).withColumn(
        "month", month_label(F.col("transaction_date"))
    )
    # Kept, as the grid and its cells both come from the sums.
    sums = materialize(rows.groupBy("account_id", "month", "category").agg(_total(F.sum("amount")).alias("total")))
    months = sums.select("account_id", "month").distinct()
    grid = months.join(sums.select("account_id", "category").distinct(), "account_id")
    cells = grid.join(sums, ["account_id", "month", "category"], "left")
    return cells.select("account_id", "month", "category", F.coalesce("total", _zero()).alias("total"))


def debit_credit_pivot(bank: DataFrame) -> DataFrame:
    """Monthly absolute debits and credits per account side by side; a missing type is 0."""
    rows = bank.filter(F.col("transaction_date").isNotNull())
    return rows.groupBy("account_id", month_label(F.col("transaction_date")).alias("month")).agg(
        _total(F.abs(F.coalesce(F.sum(F.when(F.col("transaction_type") == "debit", F.col("amount"))), _zero()))).alias("debit"),
        _total(F.coalesce(F.sum(F.when(F.col("transaction_type") == "credit", F.col("amount"))), _zero())).alias("credit"),
    )


def rolling_debit_credit(pivot: DataFrame) -> DataFrame:
    """Three-row moving averages of monthly debits and credits; the first two rows are null."""
    w = Window.partitionBy("account_id").orderBy("month").rowsBetween(-2, 0)
    full = F.count(F.lit(1)).over(w) == 3
    return pivot.select(
        "account_id",
        "month",
        "debit",
        "credit",
        F.when(full, F.avg(F.col("debit").cast("double")).over(w)).alias("debit_avg"),
        F.when(full, F.avg(F.col("credit").cast("double")).over(w)).alias("credit_avg"),
    )


def top_debit_categories(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories per account with the largest absolute totals (totals stay signed)."""
    w = Window.partitionBy("account_id").orderBy(F.abs("total").desc(), F.col("category").asc_nulls_last())
    ranked = summary.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("account_id", F.col("rank").cast("int"), "category", "total")


def expenses_vs_sales(
    all_matches: DataFrame, sales: DataFrame, start: _dt.date, end: _dt.date, view: str = "monthly"
) -> DataFrame:
    """Per account and period: absolute expenses (every matching rule) against till sales."""
    e = (
        all_matches.filter(in_range(F.col("transaction_date"), start, end))
        .groupBy("account_id", period_start(F.col("transaction_date"), view).alias("period"))
        .agg(_total(F.sum(F.abs("amount"))).alias("expenses"))
    )
    s = (
        sales.filter(in_range(F.col("sale_date"), start, end))
        .groupBy("account_id", period_start(F.col("sale_date"), view).alias("period"))
        .agg(_total(F.sum("amount")).alias("sales"))
    )
    out = e.join(s, ["account_id", "period"], "full_outer").select(
        "account_id",
        "period",
        F.coalesce("expenses", _zero()).alias("expenses"),
        F.coalesce("sales", _zero()).alias("sales"),
    )
    return out.withColumn("net", _total(F.col("sales") - F.col("expenses")))


def category_transactions(best: DataFrame, category: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Debits of one best-match category by date, absolute amounts and the account's category total."""
    rows = best.filter((F.col("category") == category) & in_range(F.col("transaction_date"), start, end))
    acct = Window.partitionBy("account_id")
    return rows.select(
        "id",
        "account_id",
        F.col("transaction_date").alias("date"),
        "description",
        F.abs("amount").cast("decimal(12,2)").alias("amount"),
        "category",
        _total(F.sum(F.abs("amount")).over(acct)).alias("category_total"),
        F.row_number().over(acct.orderBy("transaction_date", "id")).alias("position"),
    )


def category_transactions_signed(all_rows: DataFrame, category: str, start: _dt.date, end: _dt.date) -> DataFrame:
    """Debits of one category counting every matching rule, with signed amounts and the category total.

    A debit matched by two rules of the category is listed once per rule, as
    in the all-matches view; ``position`` orders by date, id and rule.
    """
    rows = all_rows.filter((F.col("category") == category) & in_range(F.col("transaction_date"), start, end))
    acct = Window.partitionBy("account_id")
    return rows.select(
        "id",
        "rule_id",
        "account_id",
        F.col("transaction_date").alias("date"),
        "description",
        "amount",
        "category",
        _total(F.sum("amount").over(acct)).alias("category_total"),
        F.row_number().over(acct.orderBy("transaction_date", "id", "rule_id")).alias("position"),
    )


def day_drilldown(sales: DataFrame, day: _dt.date) -> DataFrame:
    """The till sales rows of one day with the file they came from."""
    return sales.filter(F.col("sale_date") == F.lit(day)).select(
        F.col("id").alias("sale_id"), "account_id", "shop_id", "payment_method", "amount", "source_file"
    )


def expense_day_drilldown(bank: DataFrame, day: _dt.date) -> DataFrame:
    """The debits of one value date with the file they came from."""
    return bank.filter((F.col("transaction_type") == "debit") & (F.col("transaction_date") == F.lit(day))).select(
        F.col("id").alias("bank_id"), "account_id", "description", "amount", "source_file"
    )
