"""Daily cash and card ledger: till sales against bank settlements, deposits and fees.

All inputs are the *current* tables (after the upserts). For the ledger, the
cumulative difference and the deposit reports, rows are first reduced to one
row per account and day with partial aggregation, so the windows that follow,
partitioned by account, hold about one row per calendar day however large the
account is. The fee search works per account and day on the settlement and
terminal rows of that day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.config import DEFAULT, TOTAL, ShopConfig
from shopledger.functions.dates import day_name, in_range
from shopledger.functions.text import fold
from shopledger.sources.tables import materialize


def _zero() -> Column:
    return F.lit(0).cast(TOTAL)


def _total(c: Column) -> Column:
    return c.cast(TOTAL)


def _sum_if(cond: Column, value: Column) -> Column:
    return _total(F.coalesce(F.sum(F.when(cond, value)), _zero()))


def daily_sales_by_method(sales: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Card and cash till sales per account and day.

    Methods compare exactly, so spelling variants are not counted, and other
    methods (MB WAY, credit card, transfer) are left out of ``sales_total``.
    """
    agg = sales.groupBy("account_id", F.col("sale_date").alias("date")).agg(
        _sum_if(F.col("payment_method") == cfg.card_method, F.col("amount")).alias("sales_card"),
        _sum_if(F.col("payment_method") == cfg.cash_method, F.col("amount")).alias("sales_cash"),
    )
    return agg.withColumn("sales_total", _total(F.col("sales_card") + F.col("sales_cash")))


def daily_credits_by_channel(bank: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Settlement and deposit credits per account and booking date."""
    desc = F.coalesce(F.col("description"), F.lit(""))
    credits = bank.filter(F.col("transaction_type") == "credit")
    return credits.groupBy("account_id", F.col("movement_date").alias("date")).agg(
        _sum_if(desc.contains(cfg.pos_marker), F.col("amount")).alias("bank_pos"),
        _sum_if(desc.contains(cfg.deposit_marker), F.col("amount")).alias("bank_deposit"),
    )


def daily_terminal_fees(terminal: DataFrame) -> DataFrame:
    """Fee total per account and day over all terminals; a missing fee counts as 0."""
    return terminal.groupBy("account_id", F.col("data").alias("date")).agg(
        _total(F.sum(F.coalesce(F.col("tsc"), F.lit(0)))).alias("tsc")
    )


_MEASURES = ("sales_card", "sales_cash", "bank_pos", "bank_deposit", "deposit_rows")


def _day_contributions(sales: DataFrame, bank: DataFrame, cfg: ShopConfig) -> DataFrame:
    """What each current sales and bank row adds to its account's day (booking day for bank rows)."""
    desc = F.coalesce(F.col("description"), F.lit(""))
    credit = F.col("transaction_type") == "credit"
    deposit = credit & desc.contains(cfg.deposit_marker)
    none = F.lit(None).cast(TOTAL)
    s = sales.select(
        "account_id",
        F.col("sale_date").alias("date"),
        F.when(F.col("payment_method") == cfg.card_method, F.col("amount")).cast(TOTAL).alias("sales_card"),
        F.when(F.col("payment_method") == cfg.cash_method, F.col("amount")).cast(TOTAL).alias("sales_cash"),
        none.alias("bank_pos"),
        none.alias("bank_deposit"),
        F.lit(0).alias("deposit_rows"),
    )
    b = bank.select(
        "account_id",
        F.col("movement_date").alias("date"),
        none.alias("sales_card"),
        none.alias("sales_cash"),
        F.when(credit & desc.contains(cfg.pos_marker), F.col("amount")).cast(TOTAL).alias("bank_pos"),
        F.when(deposit, F.col("amount")).cast(TOTAL).alias("bank_deposit"),
        deposit.cast("int").alias("deposit_rows"),
    )
    return s.unionByName(b)


def _per_day(rows: DataFrame, measures, marks: tuple[_dt.date, ...] = ()) -> DataFrame:
    """Sum contributions per account and day, adding a zero row on each ``marks`` day of every account.

    Every row also proposes its account's mark days; partial aggregation
    collapses those proposals before the shuffle, so each table is read and
    shuffled once and the account list needs no pass of its own.
    """
    if marks:
        day = F.explode(F.array_distinct(F.array(F.col("date"), *[F.lit(m) for m in marks]))).alias("day")
        rows = rows.select(
            "account_id", day, *[F.when(F.col("day") == F.col("date"), F.col(m)).alias(m) for m in measures]
        ).withColumnRenamed("day", "date")
    return rows.groupBy("account_id", "date").agg(
        *[F.coalesce(F.sum(m), F.lit(0).cast(rows.schema[m].dataType)).alias(m) for m in measures]
    )


def _with_opening(days: DataFrame, start: _dt.date, cfg: ShopConfig) -> DataFrame:
    """Add each account's previous deposit day before ``start`` and the cash sold since then."""
    acct = Window.partitionBy("account_id")
    before = F.col("date") < F.lit(start)
    prev = F.coalesce(
        F.max(F.when((F.col("deposit_rows") > 0) & before, F.col("date"))).over(acct), F.lit(cfg.no_deposit_date)
    )
    days = days.withColumn("previous_deposit_date", prev)
    cash = F.when(before & (F.col("date") >= F.col("previous_deposit_date")), F.col("sales_cash"))
    return days.withColumn("opening_cash", _total(F.coalesce(F.sum(cash).over(acct), _zero())))


def opening_cash(sales: DataFrame, bank: DataFrame, start: _dt.date, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Cash sold since the last deposit before ``start``, carried into a ledger starting then.

    The previous deposit is the latest booking date before ``start`` of a credit
    whose description contains the deposit marker; without one, all earlier cash
    counts and the date reads 1900-01-01. Each table is reduced to (account,
    day) rows in one pass; the rest works on those rows, partitioned by account.
    """
    days = _with_opening(_per_day(_day_contributions(sales, bank, cfg), _MEASURES), start, cfg)
    return days.groupBy("account_id").agg(
        F.first("previous_deposit_date").alias("previous_deposit_date"), F.first("opening_cash").alias("opening_cash")
    )


def _fill_days(days: DataFrame, start: _dt.date, end: _dt.date, measures) -> DataFrame:
    """Keep ``[start, end]`` and add the missing calendar days with zero measures.

    Every account has a row on ``start`` and on ``end`` (mark rows), so filling
    the gap after each row up to the account's next row covers the whole range.
    """
    rows = days.filter(F.col("date").between(F.lit(start), F.lit(end))).withColumn(
        "_next", F.lead("date").over(Window.partitionBy("account_id").orderBy("date"))
    )
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("date"))
    filled = rows.withColumn("_day", F.explode(F.sequence(F.col("date"), F.greatest(last, F.col("date")))))
    own = F.col("_day") == F.col("date")
    kept = [c for c in days.columns if c not in ("account_id", "date", "_next") and c not in measures]
    return filled.select(
        "account_id",
        F.col("_day").alias("date"),
        *[F.when(own, F.col(m)).otherwise(F.lit(0).cast(days.schema[m].dataType)).alias(m) for m in measures],
        *kept,
    )


def calendar_spine(accounts: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """One row per account and calendar day of ``[start, end]`` (none when start > end)."""
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day")))
    if start > end:
        return accounts.select("account_id", F.lit(None).cast("date").alias("date")).limit(0)
    return accounts.select("account_id", days.alias("date"))


def sales_vs_deposits(
    sales: DataFrame,
    bank: DataFrame,
    terminal: DataFrame,
    start: _dt.date,
    end: _dt.date,
    cfg: ShopConfig = DEFAULT,
) -> DataFrame:
    """The daily ledger per account over ``[start, end]``.

    Card side: ``diff_card = bank_pos - sales_card`` and its running balance.
    Cash side: cash sold accumulates until a deposit day; the deposit is then
    compared with the cash sold since the previous deposit day in the range (the
    day's own cash belongs to the next cycle), and the shortfall does not carry.
    Opening cash from before ``start`` counts towards the first deposit.

    Plan: each table is reduced once to (account, day) rows; every window
    after that is partitioned by account over at most one row per day. A range
    that starts after it ends has no days.
    """
    contrib = _day_contributions(sales, bank, cfg)
    days = _with_opening(_per_day(contrib, _MEASURES, (start, end)), start, cfg)
    day = _fill_days(days, start, end, _MEASURES)
    fees = daily_terminal_fees(terminal.filter(in_range(F.col("data"), start, end)))
    day = day.join(fees, ["account_id", "date"], "left").withColumn("tsc", F.coalesce(F.col("tsc"), _zero()))
    day = day.withColumn("sales_total", _total(F.col("sales_card") + F.col("sales_cash")))

    led = cash_cycle(card_running_balance(day))
    led = led.withColumn(
        "deposit_note",
        F.when(
            F.col("date") == F.lit(start),
            F.concat(
                F.lit("Inclui dinheiro desde depósito anterior ("),
                F.date_format("previous_deposit_date", "yyyy-MM-dd"),
                F.lit(")"),
            ),
        ),
    ).withColumn("day_name", day_name(F.col("date")))
    led = led.withColumn("diff_total", _total(F.col("diff_card") + F.coalesce(F.col("diff_cash"), _zero())))
    return led.select(
        "account_id",
        "date",
        "day_name",
        "sales_card",
        "sales_cash",
        "sales_total",
        "bank_pos",
        "tsc",
        "bank_deposit",
        "diff_card",
        "diff_cash",
        "diff_total",
        "card_balance",
        "cash_balance",
        "cash_before_deposit",
        "card_balance_with_fee",
        "deposit_note",
    )


def cash_on_hand(
    sales: DataFrame, bank: DataFrame, start: _dt.date, end: _dt.date, cfg: ShopConfig = DEFAULT
) -> DataFrame:
    """Cash sold but not yet deposited at the end of each day, per account over ``[start, end]``.

    With the ledger's cycles (a deposit holds the cash sold from the previous
    deposit day up to the day before its own), the cash in hand after day ``d``
    is the cash sold since the latest deposit day up to ``d``, that day
    included; before any deposit in the range it starts from the opening cash.
    Same single pass per table as the ledger.
    """
    contrib = _day_contributions(sales, bank, cfg)
    measures = ("sales_cash", "bank_deposit", "deposit_rows", "sales_card", "bank_pos")
    day = _fill_days(_with_opening(_per_day(contrib, _MEASURES, (start, end)), start, cfg), start, end, measures)
    w = Window.partitionBy("account_id").orderBy("date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_dep = F.col("bank_deposit") > 0
    c = F.col("opening_cash") + F.coalesce(F.sum("sales_cash").over(before), _zero())
    out = day.withColumn("_c", _total(c)).withColumn(
        "_c_prev_dep", F.last(F.when(is_dep, F.col("_c")), ignorenulls=True).over(before)
    )
    counted = F.when(is_dep, F.col("_c")).otherwise(F.coalesce(F.col("_c_prev_dep"), _zero()))
    return out.select(
        "account_id",
        "date",
        F.col("sales_cash").alias("cash_sold"),
        F.col("bank_deposit").alias("deposited"),
        _total(F.col("_c") + F.col("sales_cash") - counted).alias("cash_on_hand"),
    )


def card_running_balance(daily: DataFrame) -> DataFrame:
    """Card side of the ledger over gap-filled days: settlements minus card sales, summed from the first day.

    The displayed balance with fee adds only that day's fee. Needs
    ``account_id, date, bank_pos, sales_card, tsc``.
    """
    upto = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = daily.withColumn("diff_card", _total(F.col("bank_pos") - F.col("sales_card")))
    out = out.withColumn("card_balance", _total(F.sum("diff_card").over(upto)))
    return out.withColumn("card_balance_with_fee", _total(F.col("card_balance") + F.col("tsc")))


def cash_cycle(daily: DataFrame) -> DataFrame:
    """Cash side of the ledger: an accumulator of cash sold that resets at each deposit day.

    With ``C(d)`` = opening cash plus the cash of earlier days, a deposit day
    ``d`` should hold ``C(d) - C(p)`` (``p`` the previous deposit day, or 0
    without one); ``diff_cash`` is the deposit minus that, and ``cash_balance``
    its running sum. The reset only depends on input columns, so it is plain
    window arithmetic: a running sum and the last value at a deposit day.
    Needs ``account_id, date, sales_cash, bank_deposit, opening_cash``.
    """
    w = Window.partitionBy("account_id").orderBy("date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    is_dep = F.col("bank_deposit") > 0
    cash_before = F.col("opening_cash") + F.coalesce(F.sum("sales_cash").over(before), _zero())
    out = daily.withColumn("_c", _total(cash_before))
    out = out.withColumn("_c_prev_dep", F.last(F.when(is_dep, F.col("_c")), ignorenulls=True).over(before))
    out = out.withColumn(
        "cash_before_deposit", F.when(is_dep, _total(F.col("_c") - F.coalesce(F.col("_c_prev_dep"), _zero())))
    )
    out = out.withColumn("diff_cash", F.when(is_dep, _total(F.col("bank_deposit") - F.col("cash_before_deposit"))))
    out = out.withColumn("cash_balance", _total(F.sum(F.coalesce(F.col("diff_cash"), _zero())).over(upto)))
    return out.drop("_c", "_c_prev_dep")


def tag_credit_channel(bank: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Flag bank rows by channel.

    ``is_pos``: the description contains the settlement marker; ``is_deposit``:
    it contains the deposit marker (both case-sensitive, both may hold);
    ``is_exact_deposit``: trimmed and upper-cased it is exactly the deposit marker.
    """
    desc = F.coalesce(F.col("description"), F.lit(""))
    return (
        bank.withColumn("is_pos", desc.contains(cfg.pos_marker))
        .withColumn("is_deposit", desc.contains(cfg.deposit_marker))
        .withColumn("is_exact_deposit", F.upper(F.trim(desc)) == cfg.deposit_marker)
    )


def previous_deposit(anchors: DataFrame, deposit_days: DataFrame, anchor_col: str = "date") -> DataFrame:
    """Strict backward as-of join: the latest deposit day before each anchor's day, per account.

    Anchors and deposit days are sorted together per account (deposits after
    anchors on the same day, so only earlier days count); a running maximum
    picks the answer without a range join. Adds ``previous_deposit_date``.
    """
    marks = deposit_days.select("account_id", F.col("deposit_date").alias("_day"), F.lit(1).alias("_kind")).distinct()
    rows = anchors.withColumn("_day", F.col(anchor_col)).withColumn("_kind", F.lit(0))
    both = rows.unionByName(marks, allowMissingColumns=True)
    w = Window.partitionBy("account_id").orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = both.withColumn("previous_deposit_date", F.max(F.when(F.col("_kind") == 1, F.col("_day"))).over(w))
    # A deposit on the anchor's own day sorts after the anchor, so the running maximum above is strictly earlier.
    return tagged.filter(F.col("_kind") == 0).drop("_day", "_kind")


def ledger_totals(ledger: DataFrame) -> DataFrame:
    """Period totals of the daily ledger: sales, deposits only, and the total difference."""
    return ledger.groupBy("account_id").agg(
        _total(F.sum("sales_total")).alias("total_sales"),
        _total(F.sum("bank_deposit")).alias("total_credits"),
        _total(F.sum("diff_total")).alias("total_diff"),
    )


def cumulative_difference(sales: DataFrame, bank: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """Gap-filled daily ``credits - sales`` per account and its running total from ``start``.

    Sales count on their sale day, credits on their value day. Each table is
    reduced once to (account, day) rows, with range-start and range-end mark
    rows for every account, then gaps are filled and summed per account.
    """
    none = F.lit(None).cast(TOTAL)
    rows = sales.select(
        "account_id", F.col("sale_date").alias("date"), F.col("amount").cast(TOTAL).alias("sales_amount"), none.alias("credit_amount")
    ).unionByName(
        bank.select(
            "account_id",
            F.col("transaction_date").alias("date"),
            none.alias("sales_amount"),
            F.when(F.col("transaction_type") == "credit", F.col("amount")).cast(TOTAL).alias("credit_amount"),
        )
    )
    measures = ("sales_amount", "credit_amount")
    day = _fill_days(_per_day(rows, measures, (start, end)), start, end, measures)
    w = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = day.select(
        "account_id", "date", _total(F.col("sales_amount")).alias("sales_amount"), _total(F.col("credit_amount")).alias("credit_amount")
    ).withColumn("difference", _total(F.col("credit_amount") - F.col("sales_amount")))
    return out.withColumn("accumulated", _total(F.sum("difference").over(w)))


# ---------------------------------------------------------------- deposits


def exact_deposits(bank: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Credits whose trimmed, upper-cased description is exactly the deposit marker.

    Keyed by value date (``deposit_date``); rows without a value date are left out.
    """
    return bank.filter(
        (F.col("transaction_type") == "credit")
        & (F.upper(F.trim(F.col("description"))) == cfg.deposit_marker)
        & F.col("transaction_date").isNotNull()
    ).select(
        F.col("id").alias("deposit_id"),
        "account_id",
        F.col("transaction_date").alias("deposit_date"),
        "amount",
    )


def cash_sales(sales: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    return sales.filter(F.col("payment_method") == cfg.cash_method)


def cash_day_to_deposit_day(cash: DataFrame, deposits: DataFrame) -> DataFrame:
    """Map each account's cash-sale days to the first deposit day strictly after them.

    A sale made on a deposit day belongs to the next deposit. Both inputs are
    reduced to distinct days first, so each window partition holds at most two
    rows per calendar day of one account.
    """
    sale_days = cash.select("account_id", F.col("sale_date").alias("day"), F.lit(1).alias("kind")).distinct()
    dep_days = deposits.select("account_id", F.col("deposit_date").alias("day"), F.lit(0).alias("kind")).distinct()
    w = (
        Window.partitionBy("account_id")
        .orderBy(F.desc("day"), F.desc("kind"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tagged = sale_days.unionByName(dep_days).withColumn(
        "deposit_date", F.last(F.when(F.col("kind") == 0, F.col("day")), ignorenulls=True).over(w)
    )
    return tagged.filter((F.col("kind") == 1) & F.col("deposit_date").isNotNull()).select(
        "account_id", F.col("day").alias("sale_date"), "deposit_date"
    )


def deposit_gaps(bank: DataFrame, as_of: _dt.date, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Per account: last cash deposit day, days since it as of ``as_of``, and the longest gap between deposit days.

    Works on distinct deposit days (at most one row per day per account).
    """
    days = exact_deposits(bank, cfg).select("account_id", "deposit_date").distinct()
    w = Window.partitionBy("account_id").orderBy("deposit_date")
    gaps = days.withColumn("gap", F.datediff(F.col("deposit_date"), F.lag("deposit_date").over(w)))
    return gaps.groupBy("account_id").agg(
        F.max("deposit_date").alias("last_deposit_date"),
        F.datediff(F.lit(as_of), F.max("deposit_date")).alias("days_since_last_deposit"),
        F.max("gap").alias("longest_gap_days"),
    )


def deposit_cash_sales(sales: DataFrame, bank: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """For every exact deposit, the cash sales it should contain.

    Those are the cash sales on or after the previous deposit day and before the
    deposit's own day (all earlier ones for a first deposit). Two deposits on
    one day list the same sales. Computed as an equi-join on a day-to-deposit
    map, not as a range join.
    """
    # The deposits are a small slice of the bank rows and are used twice below;
    # checkpointing them keeps the bank table from being merged twice.
    deposits = materialize(exact_deposits(bank, cfg))
    cash = cash_sales(sales, cfg)
    day_map = cash_day_to_deposit_day(cash, deposits)
    assigned = cash.join(day_map, ["account_id", "sale_date"])
    return assigned.join(deposits.select("deposit_id", "account_id", "deposit_date"), ["account_id", "deposit_date"]).select(
        "deposit_id",
        "account_id",
        "deposit_date",
        F.col("id").alias("sale_id"),
        "sale_date",
        "amount",
    )


def deposit_fees(bank: DataFrame, terminal: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Each exact deposit with the card-terminal fees of its day (0 when none)."""
    fees = daily_terminal_fees(terminal).withColumnRenamed("date", "deposit_date")
    return (
        exact_deposits(bank, cfg)
        .join(fees, ["account_id", "deposit_date"], "left")
        .select("deposit_id", "account_id", "deposit_date", "amount", F.coalesce("tsc", _zero()).alias("tsc"))
    )


def flag_variance(diff: Column, cfg: ShopConfig = DEFAULT, zero_class: str | None = None) -> tuple[Column, Column]:
    """Sign class of a difference and whether it exceeds the review threshold."""
    cls = F.when(diff > 0, "positive").when(diff < 0, "negative")
    if zero_class is not None:
        cls = cls.when(diff == 0, zero_class)
    return cls, F.abs(diff) > F.lit(cfg.review_threshold).cast(TOTAL)


def deposit_breakdown(
    sales: DataFrame,
    bank: DataFrame,
    terminal: DataFrame,
    start: _dt.date,
    cfg: ShopConfig = DEFAULT,
) -> DataFrame:
    """Every exact deposit: previous deposit, the cash it should hold, fees, sales to date, shortfall.

    Sales are reduced to (account, day) rows and put in one frame with the
    deposit rows; one window per account, ordered by day number with range
    frames, then gives each deposit its previous deposit day, the cash sold
    since that day (a difference of running sums) and every sale from
    ``start`` up to its own day inclusive.
    """
    deposits = exact_deposits(bank, cfg)
    none = F.lit(None).cast(TOTAL)
    sale_days = sales.groupBy("account_id", F.col("sale_date").alias("day")).agg(
        _total(F.sum(F.when(F.col("payment_method") == cfg.cash_method, F.col("amount")))).alias("cash"),
        _total(F.sum(F.when(F.col("sale_date") >= F.lit(start), F.col("amount")))).alias("sold"),
    )
    rows = sale_days.select(
        "account_id", "day", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("deposit_id"), none.alias("amount"), "cash", "sold"
    ).unionByName(
        deposits.select(
            "account_id",
            F.col("deposit_date").alias("day"),
            F.lit(1).alias("kind"),
            "deposit_id",
            F.col("amount").cast(TOTAL).alias("amount"),
            none.alias("cash"),
            none.alias("sold"),
        )
    )
    w = Window.partitionBy("account_id").orderBy(F.datediff(F.col("day"), F.lit(_dt.date(1970, 1, 1))))
    earlier = w.rangeBetween(Window.unboundedPreceding, -1)
    upto = w.rangeBetween(Window.unboundedPreceding, 0)
    is_dep = F.col("kind") == 1
    ordered = (
        rows.withColumn("previous_deposit_date", F.max(F.when(is_dep, F.col("day"))).over(earlier))
        .withColumn("cash_before", F.coalesce(F.sum("cash").over(earlier), _zero()))
        .withColumn("total_sales_amount", _total(F.coalesce(F.sum("sold").over(upto), _zero())))
    )
    ordered = ordered.withColumn("cash_at_previous", F.last(F.when(is_dep, F.col("cash_before")), ignorenulls=True).over(earlier))
    fees = daily_terminal_fees(terminal).withColumnRenamed("date", "deposit_date")
    out = (
        ordered.filter(is_dep)
        .select(
            "deposit_id",
            "account_id",
            F.col("day").alias("deposit_date"),
            "previous_deposit_date",
            F.col("amount").cast("decimal(12,2)").alias("deposit_amount"),
            _total(F.col("cash_before") - F.coalesce(F.col("cash_at_previous"), _zero())).alias("total_cash"),
            "total_sales_amount",
        )
        .join(fees, ["account_id", "deposit_date"], "left")
        .withColumn("total_tsc", F.coalesce(F.col("tsc"), _zero()))
        .withColumn("diff", _total(F.col("deposit_amount") - F.col("total_cash")))
    )
    cls, review = flag_variance(F.col("diff"), cfg)
    return out.select(
        "deposit_id",
        "account_id",
        "deposit_date",
        "previous_deposit_date",
        "deposit_amount",
        "total_tsc",
        "total_cash",
        "total_sales_amount",
        "diff",
        cls.alias("diff_class"),
        review.alias("needs_review"),
    )


# ------------------------------------------------------- card settlements


def account_terminals(shops: DataFrame) -> DataFrame:
    """Each account's terminal ids (over all its shops), one row per account."""
    return shops.groupBy("account_id").agg(F.array_distinct(F.flatten(F.collect_list("terminals"))).alias("terms"))


def _terminal_candidates(description: Column) -> Column:
    """Terminal ids a description could name: for each digit run right before `` POS``, the text after each ``00``."""
    runs = F.regexp_extract_all(description, F.lit(r"([0-9]*) POS"), 1)
    return F.flatten(
        F.transform(
            runs,
            lambda r: F.transform(
                F.filter(
                    F.sequence(F.lit(1), F.greatest(F.length(r) - 1, F.lit(1))),
                    lambda i: F.substring(r, i, 2) == "00",
                ),
                lambda i: F.substring(r, i + 2, 1 << 20),
            ),
        )
    )


def terminal_pos_rows(bank: DataFrame, shops: DataFrame) -> DataFrame:
    """Bank rows whose description holds ``00<terminal> POS`` for a terminal of the account's shops.

    The candidate ids read off each description are tested against the
    account's terminal list (joined per account), row by row: no explode, no
    pairing of descriptions with terminals, one pass over the bank rows.
    """
    rows = bank.filter(F.col("description").contains(" POS"))
    joined = rows.join(account_terminals(shops), "account_id", "inner")
    hit = F.exists(_terminal_candidates(F.col("description")), lambda t: F.array_contains(F.col("terms"), t))
    return joined.filter(hit).drop("terms")


def nearest_fee_match(bank: DataFrame, terminal: DataFrame, shops: DataFrame) -> DataFrame:
    """Give each terminal POS bank row the fee of the same-day terminal row with the closest net.

    Candidates are the account's terminal rows of the bank row's value date with
    a net amount, whatever their terminal; ties go to the lowest candidate id; a
    null fee or no candidate gives 0. A candidate can serve several rows.

    Instead of pairing every row with every candidate of its day, rows and
    candidates are sorted together by amount within (account, day): the best
    candidate is either the nearest one at or below the amount or the nearest
    one above it. Settlement rows travel through that sort with all their
    columns, so nothing is joined back afterwards.
    """
    pos = terminal_pos_rows(bank, shops).select(
        F.col("id").alias("bank_id"), "account_id", F.col("transaction_date").alias("date"), "description", "amount"
    )
    fee_type = "struct<id:bigint,fee:decimal(12,2)>"
    # Equal nets: keep the lowest id (and its fee) so neighbours are unique values.
    cand = (
        terminal.filter(F.col("montante_liquido").isNotNull())
        .groupBy("account_id", F.col("data").alias("date"), F.col("montante_liquido").alias("value"))
        .agg(F.min(F.struct("id", F.coalesce("tsc", F.lit(0)).cast("decimal(12,2)").alias("fee"))).alias("c"))
        .select(
            "account_id",
            "date",
            "value",
            F.lit(0).alias("kind"),
            F.lit(None).cast("bigint").alias("bank_id"),
            F.lit(None).cast("string").alias("description"),
            "c",
        )
    )
    probes = pos.select(
        "account_id",
        "date",
        F.col("amount").alias("value"),
        F.lit(1).alias("kind"),
        "bank_id",
        "description",
        F.lit(None).cast(fee_type).alias("c"),
    )
    # Both frames grow from the first row, so each takes one pass; the second reads the day from the top.
    day = Window.partitionBy("account_id", "date")
    up = day.orderBy("value", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = day.orderBy(F.desc("value"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    point = F.when(F.col("kind") == 0, F.struct(F.col("value").alias("v"), F.col("c").alias("c")))
    near = (
        cand.unionByName(probes)
        .withColumn("lo", F.last(point, ignorenulls=True).over(up))
        .withColumn("hi", F.last(point, ignorenulls=True).over(down))
        .filter(F.col("kind") == 1)
    )
    d_lo = F.abs(F.col("value") - F.col("lo.v"))
    d_hi = F.abs(F.col("hi.v") - F.col("value"))
    pick = (
        F.when(F.col("lo").isNull(), F.col("hi.c"))
        .when(F.col("hi").isNull(), F.col("lo.c"))
        .when(d_lo < d_hi, F.col("lo.c"))
        .when(d_hi < d_lo, F.col("hi.c"))
        .otherwise(F.least(F.col("lo.c"), F.col("hi.c")))
    )
    return near.select(
        "bank_id",
        "account_id",
        "date",
        "description",
        F.col("value").alias("amount"),
        F.coalesce(pick.getField("fee"), F.lit(0).cast("decimal(12,2)")).alias("tsc"),
        F.col("date").alias("credited_date"),
    )


def terminal_fee_rate(terminal: DataFrame) -> DataFrame:
    """Monthly gross, fees and fee rate per account and terminal, to watch acquirer charges.

    A missing fee counts as 0; the rate is fees over gross as a double, 0 when
    the gross is 0.
    """
    rows = terminal.groupBy("account_id", "tpa_number", F.date_format("data", "yyyy-MM").alias("month")).agg(
        _total(F.sum("montante")).alias("gross"), _total(F.sum(F.coalesce(F.col("tsc"), F.lit(0)))).alias("fees")
    )
    rate = F.when(F.col("gross") == 0, F.lit(0.0)).otherwise(F.col("fees").cast("double") / F.col("gross").cast("double"))
    return rows.withColumn("fee_rate", rate)


def pos_day_summary(
    sales: DataFrame, bank: DataFrame, terminal: DataFrame, shops: DataFrame, cfg: ShopConfig = DEFAULT
) -> DataFrame:
    """Debit-card till sales per account and day against the settlements credited and their fees."""
    card = fold(F.col("payment_method")).contains(fold(F.lit(cfg.card_method)))
    s = (
        sales.filter(card)
        .groupBy("account_id", F.col("sale_date").alias("date"))
        .agg(_total(F.sum("amount")).alias("total_sales"))
    )
    m = (
        nearest_fee_match(bank, terminal, shops)
        .groupBy("account_id", "date")
        .agg(_total(F.sum("amount")).alias("total_credits"), _total(F.sum("tsc")).alias("total_tsc"))
    )
    out = s.join(m, ["account_id", "date"], "full_outer").select(
        "account_id",
        "date",
        F.coalesce("total_sales", _zero()).alias("total_sales"),
        F.coalesce("total_credits", _zero()).alias("total_credits"),
        F.coalesce("total_tsc", _zero()).alias("total_tsc"),
    )
    out = out.withColumn("total_diff", _total(F.col("total_sales") - F.col("total_credits")))
    _, review = flag_variance(F.col("total_diff"), cfg)
    return out.withColumn(
        "diff_class", F.when(F.col("total_diff") >= 0, "positive").otherwise("negative")
    ).withColumn("needs_review", review)


def variance_alerts(pos_days: DataFrame, deposits: DataFrame) -> DataFrame:
    """Card days and cash deposits that need review, in one list."""
    card = pos_days.filter("needs_review").select(
        F.lit("card").alias("kind"), "account_id", "date", F.lit(None).cast("bigint").alias("ref_id"), F.col("total_diff").alias("diff")
    )
    cash = deposits.filter("needs_review").select(
        F.lit("cash").alias("kind"), "account_id", F.col("deposit_date").alias("date"), F.col("deposit_id").alias("ref_id"), "diff"
    )
    return card.unionByName(cash)
