"""Are the books complete: months restated after their close, days that no imported file covers, and statements that do not add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.config import TOTAL
from shopledger.functions.dates import month_label
from shopledger.functions.text import fold_key

# A month's books close when this day of the next month ends (UTC).
CLOSING_DAY = 8
_TOTALS = ("sales", "credits", "debits")


def loaded_before_close(day: Column, loaded_at: Column) -> Column:
    """Whether a row was loaded while the month of its ``day`` was still open."""
    closed_from = F.date_add(F.add_months(F.trunc(day, "MM"), 1), CLOSING_DAY)
    return F.unix_seconds(loaded_at) < F.unix_date(closed_from).cast("bigint") * 86400


def _two_versions(rows: DataFrame, key: list[str], day: str, first: dict[str, str], last: dict[str, str]) -> DataFrame:
    """The merged row of each key twice, ``at_close`` and now, from one aggregation.

    ``first`` columns come from the key's first load and ``last`` ones from its latest. The day is part of the key,
    so all rows of a key share one closing date, and its version at close merges only the rows loaded by then.
    """
    in_time = F.when(loaded_before_close(F.col(day), F.col("loaded_at")), F.col("id"))

    def version(at_close: bool, order: Column) -> Column:
        columns = [F.min_by(c, order).alias(name) for name, c in first.items()]
        columns += [F.max_by(c, order).alias(name) for name, c in last.items()]
        return F.struct(F.lit(at_close).alias("at_close"), F.count(order).alias("loads"), *columns)

    both = rows.groupBy(*key).agg(version(True, in_time).alias("then"), version(False, F.col("id")).alias("now"))
    return both.select(*key, F.explode(F.array("then", "now")).alias("v")).select(*key, "v.*").filter("loads > 0")


def restate_closed_months(sales_log: DataFrame, bank_log: DataFrame) -> DataFrame:
    """Months whose sales, credits or debits changed after their books closed, with both totals.

    Takes the append logs, not the current tables. Both versions follow the upsert rules, so an
    amount corrected after the close still has its old value at close.
    """
    none = F.lit(0).cast(TOTAL)
    sales = _two_versions(
        sales_log.withColumn("_method", fold_key(F.col("payment_method"))),
        ["shop_id", "sale_date", "_method"],
        "sale_date",
        {"account_id": "account_id"},
        {"amount": "amount"},
    ).select("account_id", F.col("sale_date").alias("day"), "at_close", F.col("amount").alias("sales"), none.alias("credits"), none.alias("debits"))

    dated = bank_log.filter(F.col("transaction_date").isNotNull()).withColumn("_text", fold_key(F.col("description")))
    bank = _two_versions(
        dated, ["account_id", "transaction_date", "amount", "_text"], "transaction_date", {}, {"type": "transaction_type"}
    ).select(
        "account_id",
        F.col("transaction_date").alias("day"),
        "at_close",
        none.alias("sales"),
        F.when(F.col("type") == "credit", F.col("amount")).otherwise(none).alias("credits"),
        F.when(F.col("type") == "debit", F.col("amount")).otherwise(none).alias("debits"),
    )

    def total(name: str, at_close: bool) -> Column:
        whole = F.coalesce(F.sum(F.when(F.col("at_close") == at_close, F.col(name))), none)
        return (F.abs(whole) if name == "debits" else whole).cast(TOTAL).alias(f"{name}_{'at_close' if at_close else 'now'}")

    months = sales.unionByName(bank).groupBy("account_id", month_label(F.col("day")).alias("month"))
    totals = months.agg(*(total(name, at_close) for name in _TOTALS for at_close in (True, False)))
    changed = F.lit(False)
    for name in _TOTALS:
        changed |= F.col(f"{name}_at_close") != F.col(f"{name}_now")
    return totals.filter(changed)


def uncovered_days(files: DataFrame, group: list[str]) -> DataFrame:
    """The gaps between the intervals ``first_day`` to ``last_day`` of each group, as ``gap_start``, ``gap_end`` and ``days``.

    Intervals may nest, overlap or touch. Only the longest of those that start on one day matters,
    so a group is sorted with at most one row for each day of the calendar.
    """
    longest = files.groupBy(*group, "first_day").agg(F.max("last_day").alias("last_day"))
    earlier = Window.partitionBy(*group).orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    reached = longest.withColumn("reached", F.max("last_day").over(earlier))
    days = F.datediff("first_day", "reached") - 1
    return reached.filter(days > 0).select(
        *group, F.date_add("reached", 1).alias("gap_start"), F.date_sub("first_day", 1).alias("gap_end"), days.alias("days")
    )


def find_missing_files(bank: DataFrame, terminal: DataFrame, sales: DataFrame) -> DataFrame:
    """Days between imported files that no file covers, per bank account, card terminal and shop.

    Takes imported rows. ``bank`` and ``terminal`` rows name their file by ``file_id``, ``sales`` rows by
    ``path``. A file covers every day from its first row to its last; importing a copy changes nothing.
    """
    number = F.ltrim(F.col("tpa_number"), F.lit("0"))
    kinds = [
        bank.select(F.lit("bank").alias("kind"), "account_id", F.lit(None).cast("string").alias("unit"), F.col("file_id").cast("string").alias("file"), F.col("movement_date").alias("day")),
        terminal.filter(number != "").select(F.lit("tpa").alias("kind"), "account_id", number.alias("unit"), F.col("file_id").cast("string").alias("file"), F.col("data").alias("day")),
        sales.select(F.lit("sales").alias("kind"), "account_id", F.col("shop_id").cast("string").alias("unit"), F.col("path").alias("file"), F.col("sale_date").alias("day")),
    ]
    rows = kinds[0].unionByName(kinds[1]).unionByName(kinds[2])
    group = ["kind", "account_id", "unit"]
    files = rows.groupBy(*group, "file").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return uncovered_days(files, group)


def statement_balance_breaks(rows: DataFrame) -> DataFrame:
    """Imported statement lines whose balance did not move by their amount.

    Such a line was signed wrongly, or lines before it were lost or repeated. Takes signed rows with their
    ``balance``. Statements that list the newest line first are read from the bottom. The first line of a
    statement has nothing to be compared with; neither has a line without a balance, nor the one after it.
    """
    lines = Window.partitionBy("file_id").orderBy("line_no")
    whole = lines.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    newest_first = F.first("movement_date").over(whole) > F.last("movement_date").over(whole)
    before = F.when(newest_first, F.lead("balance").over(lines)).otherwise(F.lag("balance").over(lines))
    changed = rows.withColumn("balance_change", (F.col("balance") - before).cast(TOTAL))
    return changed.filter(F.col("balance_change") != F.col("amount")).select(
        "file_id",
        "path",
        "line_no",
        "account_id",
        "movement_date",
        "amount",
        "balance_change",
        (F.col("balance_change") - F.col("amount")).cast(TOTAL).alias("unexplained"),
    )
