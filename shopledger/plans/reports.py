"""Report jobs over a ledger folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds the tables as Parquet (``<root>/<table>.parquet``). The jobs read
the append logs, derive the current tables with the upserts, and run one
operator with the shop's standard report parameters. They are lazy: nothing
runs until the caller writes or collects the result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.config import DEFAULT
from shopledger.functions.dates import relative_start
from shopledger.operators import books, classify, expenses, ledger, matching, rules, settlements, suggest, upserts
from shopledger.sources.tables import read_table

RANGE_START = DEFAULT.range_start
RANGE_END = DEFAULT.range_end
OPENING_START = _dt.date(2024, 1, 1)
EVOLUTION_CATEGORIES = ("Compras", "Fornecedores", "Combustível")
LISTED_CATEGORY = "Fornecedores"
DRILLDOWN_DAY = _dt.date(2024, 3, 15)
TOP_K = 10
# Default rules a new shop starts with: (description pattern, category).
DEFAULT_RULES = (
    ("PADARIA", "Compras"),
    ("VIGIA", "Alarme"),
    ("VIGIA", "Alarme"),
    ("NORTEVOLT", "Energia"),
    ("MINIMERCADO", "Compras"),
)


def current_bank(spark: SparkSession, root: str) -> DataFrame:
    return upserts.upsert_bank_movements(read_table(spark, root, "bank_movements"))


def current_sales(spark: SparkSession, root: str) -> DataFrame:
    return upserts.upsert_till_sales(read_table(spark, root, "till_sales"))


def current_terminal(spark: SparkSession, root: str) -> DataFrame:
    return upserts.upsert_terminal_movements(read_table(spark, root, "terminal_movements"))


def _rules(spark, root):
    return read_table(spark, root, "expense_rules")


def _assignments(spark, root):
    return read_table(spark, root, "rule_assignments")


# ----------------------------------------------------------------- upserts


def upsert_bank_movements(spark: SparkSession, root: str) -> DataFrame:
    """Current bank rows: one per account, value date, amount and folded description."""
    return current_bank(spark, root)


def upsert_till_sales(spark: SparkSession, root: str) -> DataFrame:
    """Current till totals: one per shop, day and folded payment method."""
    return current_sales(spark, root)


def upsert_terminal_movements(spark: SparkSession, root: str) -> DataFrame:
    """Current terminal rows: one per account, day and terminal id."""
    return current_terminal(spark, root)


# ------------------------------------------------------------------ ledger


def daily_sales_by_method(spark: SparkSession, root: str) -> DataFrame:
    return ledger.daily_sales_by_method(current_sales(spark, root))


def daily_credits_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return ledger.daily_credits_by_channel(current_bank(spark, root))


def daily_terminal_fees(spark: SparkSession, root: str) -> DataFrame:
    return ledger.daily_terminal_fees(current_terminal(spark, root))


def terminal_fee_rate(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fee rate per account and terminal over the current terminal rows."""
    return ledger.terminal_fee_rate(current_terminal(spark, root))


def opening_cash(spark: SparkSession, root: str) -> DataFrame:
    return ledger.opening_cash(current_sales(spark, root), current_bank(spark, root), OPENING_START)


def sales_vs_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Daily cash and card ledger per account over the reporting range."""
    return ledger.sales_vs_deposits(
        current_sales(spark, root), current_bank(spark, root), current_terminal(spark, root), RANGE_START, RANGE_END
    )


def cash_on_hand(spark: SparkSession, root: str) -> DataFrame:
    """Cash sold but not yet deposited at the end of each day, per account, over the reporting range."""
    return ledger.cash_on_hand(current_sales(spark, root), current_bank(spark, root), RANGE_START, RANGE_END)


def ledger_totals(spark: SparkSession, root: str) -> DataFrame:
    return ledger.ledger_totals(sales_vs_deposits(spark, root))


def cumulative_difference(spark: SparkSession, root: str) -> DataFrame:
    return ledger.cumulative_difference(current_sales(spark, root), current_bank(spark, root), RANGE_START, RANGE_END)


def deposit_cash_sales(spark: SparkSession, root: str) -> DataFrame:
    return ledger.deposit_cash_sales(current_sales(spark, root), current_bank(spark, root))


def deposit_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Last cash deposit, days since it at the end of the reporting range, and the longest gap, per account."""
    return ledger.deposit_gaps(current_bank(spark, root), RANGE_END)


def deposit_fees(spark: SparkSession, root: str) -> DataFrame:
    return ledger.deposit_fees(current_bank(spark, root), current_terminal(spark, root))


def deposit_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return ledger.deposit_breakdown(
        current_sales(spark, root), current_bank(spark, root), current_terminal(spark, root), RANGE_START
    )


def nearest_fee_match(spark: SparkSession, root: str) -> DataFrame:
    return ledger.nearest_fee_match(current_bank(spark, root), current_terminal(spark, root), read_table(spark, root, "shops"))


def pos_day_summary(spark: SparkSession, root: str) -> DataFrame:
    return ledger.pos_day_summary(
        current_sales(spark, root), current_bank(spark, root), current_terminal(spark, root), read_table(spark, root, "shops")
    )


def variance_alerts(spark: SparkSession, root: str) -> DataFrame:
    return ledger.variance_alerts(pos_day_summary(spark, root), deposit_breakdown(spark, root))


def restate_closed_months(spark: SparkSession, root: str) -> DataFrame:
    """Months whose sales, credits or debits changed after their books had closed."""
    return books.restate_closed_months(read_table(spark, root, "till_sales"), read_table(spark, root, "bank_movements"))


# ------------------------------------------------------------- settlements


def trace_terminal_settlements(spark: SparkSession, root: str, bank: DataFrame | None = None) -> DataFrame:
    """For every card terminal and day, when the bank credited its takings; ``bank`` saves merging the bank table again."""
    bank = current_bank(spark, root) if bank is None else bank
    return settlements.trace_terminal_settlements(current_terminal(spark, root), bank)


def settlement_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days between debit-card sales and their settlement, per account and month."""
    return settlements.settlement_lag(
        current_sales(spark, root), trace_terminal_settlements(spark, root), read_table(spark, root, "shops")
    )


def trace_sales_to_bank(spark: SparkSession, root: str) -> DataFrame:
    """For every till sale, the day its money reached the bank."""
    bank = settlements.dated_credits(current_bank(spark, root))
    return settlements.trace_sales_to_bank(
        current_sales(spark, root),
        bank,
        trace_terminal_settlements(spark, root, bank),
        read_table(spark, root, "shops"),
    )


# ---------------------------------------------------------------- matching


def match_sales_to_credits(spark: SparkSession, root: str) -> DataFrame:
    return matching.match_sales_to_credits(current_sales(spark, root), current_bank(spark, root))


def unmatched_sales(spark: SparkSession, root: str) -> DataFrame:
    return matching.unmatched_sales(current_sales(spark, root), current_bank(spark, root))


def unmatched_credits(spark: SparkSession, root: str) -> DataFrame:
    return matching.unmatched_credits(current_sales(spark, root), current_bank(spark, root))


def duplicate_credits(spark: SparkSession, root: str) -> DataFrame:
    return matching.duplicate_credits(current_bank(spark, root))


def reconciliation_counts(spark: SparkSession, root: str) -> DataFrame:
    return matching.reconciliation_counts(current_sales(spark, root), current_bank(spark, root))


def daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return matching.daily_reconciliation(current_sales(spark, root), current_bank(spark, root))


def monthly_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return matching.monthly_reconciliation(current_sales(spark, root), current_bank(spark, root))


# ------------------------------------------------------------------- rules


def seed_rules(spark: SparkSession, root: str) -> DataFrame:
    return rules.seed_rules(spark, _rules(spark, root), DEFAULT_RULES)


def apply_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    return rules.apply_rule_changes(_rules(spark, root), read_table(spark, root, "rule_changes"))


def list_rules(spark: SparkSession, root: str) -> DataFrame:
    return rules.list_rules(_rules(spark, root))


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    return rules.distinct_categories(_rules(spark, root))


# ---------------------------------------------------------- classification


def pending_debits(spark: SparkSession, root: str) -> DataFrame:
    return classify.pending_debits(current_bank(spark, root), _assignments(spark, root))


def classify_first_match(spark: SparkSession, root: str) -> DataFrame:
    return classify.classify_first_match(current_bank(spark, root), _rules(spark, root), _assignments(spark, root))


def classify_best_match(spark: SparkSession, root: str) -> DataFrame:
    return classify.classify_best_match(current_bank(spark, root), _rules(spark, root))


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many current debits, and how much money, each rule wins under the best-match order."""
    return classify.rule_coverage(current_bank(spark, root), _rules(spark, root))


def classify_all_matches(spark: SparkSession, root: str) -> DataFrame:
    return classify.classify_all_matches(current_bank(spark, root), _rules(spark, root))


def classified_debits(spark: SparkSession, root: str) -> DataFrame:
    return classify.classified_debits(_assignments(spark, root), current_bank(spark, root))


def reclassify_after_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    before = _rules(spark, root)
    after = rules.apply_rule_changes(before, read_table(spark, root, "rule_changes"))
    return classify.reclassify_after_rule_changes(current_bank(spark, root), before, after)


def suggest_debit_category(spark: SparkSession, root: str) -> DataFrame:
    """A learned category for every current debit that no rule classifies."""
    bank = current_bank(spark, root)
    unclassified = classify.classify_best_match(bank, _rules(spark, root)).filter(
        F.col("category") == DEFAULT.unclassified
    )
    counts, cats = suggest.train_word_model(classify.classified_debits(_assignments(spark, root), bank))
    return suggest.suggest_categories(
        unclassified.select("id", "account_id", "transaction_date", "description", "amount"), counts, cats
    )


def unclassified_words(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent words among each account's debits that no rule classifies."""
    best = classify.classify_best_match(current_bank(spark, root), _rules(spark, root))
    return suggest.unclassified_words(best.filter(F.col("category") == DEFAULT.unclassified), 20)


# ---------------------------------------------------------------- expenses


def debit_summary_by_category(spark: SparkSession, root: str) -> DataFrame:
    return expenses.debit_summary_by_category(classified_debits(spark, root))


def expense_category_share(spark: SparkSession, root: str) -> DataFrame:
    return expenses.expense_category_share(classify_best_match(spark, root), RANGE_START, RANGE_END)


def expense_share_recent(spark: SparkSession, root: str) -> DataFrame:
    """Expense shares by best-match category over the last 12 months seen from the end of the reporting range."""
    start = relative_start("12m", RANGE_END)
    return expenses.expense_category_share(classify_best_match(spark, root), start, RANGE_END)


def expense_category_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return expenses.expense_category_drilldown(classify_all_matches(spark, root), RANGE_START, RANGE_END)


def monthly_bank_flow(spark: SparkSession, root: str) -> DataFrame:
    return expenses.monthly_bank_flow(current_bank(spark, root), RANGE_START, RANGE_END)


def category_evolution(spark: SparkSession, root: str) -> DataFrame:
    return expenses.category_evolution(classify_all_matches(spark, root), EVOLUTION_CATEGORIES, RANGE_START, RANGE_END)


def category_evolution_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (Monday-based) absolute spending per account for the chosen categories, every matching rule."""
    return expenses.category_evolution(
        classify_all_matches(spark, root), EVOLUTION_CATEGORIES, RANGE_START, RANGE_END, "weekly"
    )


def category_series(spark: SparkSession, root: str) -> DataFrame:
    bank = current_bank(spark, root)
    accounts = classify.current_debits(bank).select("account_id").distinct()
    evo = expenses.category_evolution(
        classify.classify_all_matches(bank, _rules(spark, root)), EVOLUTION_CATEGORIES, RANGE_START, RANGE_END
    )
    return expenses.category_series(evo, accounts, EVOLUTION_CATEGORIES)


def monthly_debits(spark: SparkSession, root: str) -> DataFrame:
    return expenses.monthly_debits(current_bank(spark, root))


def category_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    return expenses.category_month_pivot(classified_debits(spark, root))


def debit_credit_pivot(spark: SparkSession, root: str) -> DataFrame:
    return expenses.debit_credit_pivot(current_bank(spark, root))


def rolling_debit_credit(spark: SparkSession, root: str) -> DataFrame:
    return expenses.rolling_debit_credit(debit_credit_pivot(spark, root))


def top_debit_categories(spark: SparkSession, root: str) -> DataFrame:
    return expenses.top_debit_categories(debit_summary_by_category(spark, root), TOP_K)


def expenses_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    bank = current_bank(spark, root)
    return expenses.expenses_vs_sales(
        classify.classify_all_matches(bank, _rules(spark, root)), current_sales(spark, root), RANGE_START, RANGE_END
    )


def weekly_expenses_vs_sales(spark: SparkSession, root: str) -> DataFrame:
    """Expenses (every matching rule) against till sales per account and Monday-based week."""
    bank = current_bank(spark, root)
    return expenses.expenses_vs_sales(
        classify.classify_all_matches(bank, _rules(spark, root)), current_sales(spark, root), RANGE_START, RANGE_END, "weekly"
    )


def category_transactions(spark: SparkSession, root: str) -> DataFrame:
    return expenses.category_transactions(classify_best_match(spark, root), LISTED_CATEGORY, RANGE_START, RANGE_END)


def category_transactions_signed(spark: SparkSession, root: str) -> DataFrame:
    """Debits of the listed category counting every matching rule, signed, by date."""
    rows = classify.all_match_rows(current_bank(spark, root), _rules(spark, root))
    return expenses.category_transactions_signed(rows, LISTED_CATEGORY, RANGE_START, RANGE_END)


def day_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return expenses.day_drilldown(current_sales(spark, root), DRILLDOWN_DAY)




def expense_day_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """The current debits of the drill-down day, every account, with their source file."""
    return expenses.expense_day_drilldown(current_bank(spark, root), DRILLDOWN_DAY)
