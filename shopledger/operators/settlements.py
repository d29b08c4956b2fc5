"""Follow takings to the bank: card terminals, debit-card sales, and every other payment method.

Card settlements name terminals by number, deposits stand for the cash of several days, and
transfers repeat the exact amount of a sale. Each trace tells the day the money arrived,
or null if it never did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.config import DEFAULT, ShopConfig
from shopledger.functions.dates import month_label
from shopledger.functions.text import fold, strip_blanks
from shopledger.operators import ledger
from shopledger.operators.ranks import ranked
from shopledger.sources.tables import materialize


def without_leading_zeros(number: Column) -> Column:
    """A terminal number as it compares: leading zeros dropped, one digit always kept."""
    return F.regexp_replace(number, "^0+(.)", "$1")


def dated_credits(bank: DataFrame) -> DataFrame:
    """The current credits with a value date, merged once and kept for all the traces that read them.

    They stand for the whole bank table in every trace: no other row can pay anything.
    """
    credits = bank.filter((F.col("transaction_type") == "credit") & F.col("transaction_date").isNotNull())
    return materialize(credits.select("id", "account_id", "transaction_date", "description", "amount", "transaction_type"))


def _paid_terminal_days(terminal: DataFrame, bank: DataFrame, cfg: ShopConfig) -> DataFrame:
    """The different ``(amount, day)`` of the credits that pay each account, terminal number and terminal day.

    An as-of join on numbers read from the descriptions: takings and credits of one exact amount at
    one terminal number are sorted together by day, and each credit looks back to the latest takings.
    Merged bank rows hold a description once a day, so such a group has few rows for each day.
    """
    description = F.coalesce("description", F.lit(""))
    numbers = F.array_distinct(
        F.transform(F.regexp_extract_all(description, F.lit("([0-9]+)"), 1), without_leading_zeros)
    )
    credits = bank.filter(
        (F.col("transaction_type") == "credit") & F.col("transaction_date").isNotNull() & description.contains(cfg.pos_marker)
    )
    named = credits.select(
        "id",
        "account_id",
        "amount",
        F.col("transaction_date").alias("day"),
        F.lit(True).alias("credit"),
        F.explode(numbers).alias("number"),
    )
    takings = terminal.select(
        F.lit(None).cast("bigint").alias("id"),
        "account_id",
        F.explode(F.array("montante", "montante_liquido")).alias("amount"),
        F.col("data").alias("day"),
        F.lit(False).alias("credit"),
        without_leading_zeros(F.col("tpa_number")).alias("number"),
    ).filter(F.col("amount").isNotNull() & F.col("number").isNotNull() & F.col("day").isNotNull())
    # In day order, a window's default frame takes in every row of the current day.
    back = Window.partitionBy("account_id", "number", "amount").orderBy("day")
    fits = (
        takings.unionByName(named)
        .withColumn("taken", F.max(F.when(~F.col("credit"), F.col("day"))).over(back))
        .filter(F.col("credit") & F.col("taken").isNotNull())
    )
    # A description can name several terminals; the latest day among them is the one that is paid.
    latest = F.max("taken").over(Window.partitionBy("id", "account_id", "amount", "day"))
    return (
        fits.withColumn("latest", latest)
        .filter(F.col("taken") == F.col("latest"))
        .groupBy("account_id", "number", F.col("taken").alias("date"))
        .agg(F.collect_set(F.struct("amount", "day")).alias("paid"))
    )


def trace_terminal_settlements(terminal: DataFrame, bank: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Every current terminal row with the day the bank first credited it.

    A card settlement fits the terminal rows of its account whose number stands in its description
    (leading zeros ignored), whose gross or net it equals, and which are no later. It pays
    those of the latest day it fits.
    """
    rows = terminal.select(
        F.col("id").alias("terminal_row_id"),
        "account_id",
        F.col("data").alias("date"),
        "tpa_number",
        "montante",
        "montante_liquido",
        without_leading_zeros(F.col("tpa_number")).alias("number"),
    )
    own = F.filter("paid", lambda p: (p["amount"] == F.col("montante")) | (p["amount"] == F.col("montante_liquido")))
    return (
        rows.join(_paid_terminal_days(terminal, bank, cfg), ["account_id", "number", "date"], "left")
        .withColumn("credited_date", F.array_min(F.transform(own, lambda p: p["day"])))
        .withColumn("days", F.datediff("credited_date", "date"))
        .select(
            "terminal_row_id", "account_id", "date", "tpa_number", "montante", "montante_liquido", "credited_date", "days"
        )
    )


def is_debit_card(method: Column, cfg: ShopConfig = DEFAULT) -> Column:
    """Whether a payment method names the debit card, whatever its case and accents."""
    return fold(method).contains(fold(F.lit(cfg.card_method)))


def settled_card_sales(sales: DataFrame, settlements: DataFrame, shops: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Debit-card sales with ``settled_on``, the day the last terminal row of their shop and day was credited.

    It is null unless the shop has terminal rows that day and every one of them was credited.
    """
    listed = shops.select("shop_id", F.explode("terminals").alias("number")).select(
        "shop_id", without_leading_zeros(F.col("number")).alias("number")
    )
    # The same rows as can be takings above, so the terminal table is merged once for both.
    days = (
        settlements.withColumn("number", without_leading_zeros(F.col("tpa_number")))
        .filter(F.col("number").isNotNull())
        .join(listed.distinct(), "number")
        .groupBy("account_id", "shop_id", F.col("date").alias("sale_date"))
        .agg(F.when(F.every(F.col("credited_date").isNotNull()), F.max("credited_date")).alias("settled_on"))
    )
    return sales.filter(is_debit_card(F.col("payment_method"), cfg)).join(days, ["account_id", "shop_id", "sale_date"], "left")


def settlement_lag(sales: DataFrame, settlements: DataFrame, shops: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Days from debit-card sale to settlement, per account and month of the sale."""
    lag = F.datediff("settled_on", "sale_date")
    return (
        settled_card_sales(sales, settlements, shops, cfg)
        .groupBy("account_id", month_label(F.col("sale_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count("settled_on").alias("settled_sales"),
            F.avg(lag).alias("avg_days"),
            F.max(lag).alias("max_days"),
        )
    )


def paid_latest_first(sales: DataFrame, credits: DataFrame) -> DataFrame:
    """``sale_id`` and ``banked_on`` for each sale that a credit pays; each credit pays the latest open sale of its amount.

    Takes ``id, account_id, amount, day`` on both sides. Open sales form a stack: a sale
    lies at some height, and the next credit that takes from that height pays it. The
    heights at the end of each day follow from daily counts alone, and a height is filled and emptied
    at most once a day. So no window grows with the sales of an account or amount, only with the calendar.
    """
    key = ["account_id", "amount"]
    columns = ["id", *key, "day"]
    both = sales.select(*columns, F.lit(False).alias("credit")).unionByName(credits.select(*columns, F.lit(True).alias("credit")))
    events = materialize(both)

    upto = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    height = F.col("sum") - F.least(F.min("sum").over(upto), F.lit(0))
    days = (
        events.groupBy(*key, "day")
        .agg(F.count_if(~F.col("credit")).alias("sold"), F.count_if("credit").alias("credited"))
        .withColumn("sum", F.sum(F.col("sold") - F.col("credited")).over(upto))
        .withColumn("height", height)
        .withColumn("floor", F.coalesce(F.lag("height").over(Window.partitionBy(*key).orderBy("day")), F.lit(0)))
    )
    placed = ranked(events, [*key, "day", "credit"], "id", "k").join(days.select(*key, "day", "floor", "sold"), [*key, "day"])
    at = F.when(F.col("credit"), F.col("floor") + F.col("sold") - F.col("k") + 1).otherwise(F.col("floor") + F.col("k"))
    levels = placed.withColumn("level", at).filter(F.col("level") > 0)
    following = Window.partitionBy(*key, "level").orderBy("day", "credit")
    return (
        levels.withColumn("banked_on", F.lead("day").over(following))
        .filter(~F.col("credit") & F.col("banked_on").isNotNull())
        .select(F.col("id").alias("sale_id"), "banked_on")
    )


def trace_sales_to_bank(
    sales: DataFrame, bank: DataFrame, settlements: DataFrame, shops: DataFrame, cfg: ShopConfig = DEFAULT
) -> DataFrame:
    """Every current sale with the day its money reached the bank.

    Cash arrives with the next deposit of its account, debit-card sales when all terminals
    of their shop are settled, and other methods by credits of exactly their amount that are neither
    settlements nor deposits.
    """
    method = fold(strip_blanks(F.col("payment_method")))
    kind = F.when(method == fold(F.lit(cfg.cash_method)), "cash").when(is_debit_card(F.col("payment_method"), cfg), "card").otherwise("other")
    sales = materialize(sales.select("id", "account_id", "shop_id", "sale_date", "payment_method", "amount", kind.alias("kind")))

    deposits = ledger.exact_deposits(bank, cfg)
    is_cash = F.col("kind") == "cash"
    cash = sales.filter(is_cash)
    cash_days = ledger.cash_day_to_deposit_day(cash, deposits).withColumnRenamed("deposit_date", "deposited_on")
    card = settled_card_sales(sales.filter(F.col("kind") == "card"), settlements, shops, cfg).select(
        F.col("id").alias("sale_id"), F.col("settled_on").alias("banked_on")
    )
    described = F.upper(F.coalesce("description", F.lit("")))
    credits = bank.filter(
        (F.col("transaction_type") == "credit")
        & F.col("transaction_date").isNotNull()
        & ~described.contains(cfg.pos_marker)
        & ~described.contains(cfg.deposit_marker)
    ).withColumn("day", F.col("transaction_date"))
    other = paid_latest_first(sales.filter(F.col("kind") == "other").withColumn("day", F.col("sale_date")), credits)

    arrived = card.unionByName(other).withColumnRenamed("sale_id", "id")
    # Only cash looks for a deposit day, so no other sale is shuffled by day.
    deposited = cash.join(cash_days, ["account_id", "sale_date"], "left")
    return (
        deposited.unionByName(sales.filter(~is_cash), allowMissingColumns=True)
        .join(arrived, "id", "left")
        .withColumn("banked_on", F.coalesce("banked_on", "deposited_on"))
        .select(
            F.col("id").alias("sale_id"),
            "account_id",
            "sale_date",
            "payment_method",
            "amount",
            "banked_on",
            F.datediff("banked_on", "sale_date").alias("days"),
        )
    )
