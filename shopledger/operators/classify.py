"""Expense classification of bank debits by description rules.

Three classifiers with deliberately different semantics:

* ``first``  - literal, lower-cased substring test; the lowest rule id wins; the
  result is stored once per debit (``rule_assignments``).
* ``best``   - ``LIKE`` test ignoring case and accents; lowest priority (null
  first), then longest pattern in bytes, then lowest id; ``Unclassified`` else.
* ``all``    - same test as ``best``, one row per matching rule (fans out).

The rule list is a small dimension. It is turned into one sorted array by an
uncorrelated scalar subquery, evaluated once per query and shipped with the plan,
and every debit is tested against it inside its own task: no join, no shuffle of
the debits. Every executor holds the whole list, and a debit's work grows with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.config import DEFAULT, ShopConfig
from shopledger.functions.text import fold


def _rule_structs(rules: DataFrame, mode: str) -> DataFrame:
    """Rules as sortable structs: the sort key first, then the match fields."""
    pattern = F.col("description_pattern")
    if mode == "first":
        key = [F.col("id").alias("k1")]
        pat = F.lower(pattern)
        wild = F.lit(False)
    else:
        key = [
            F.col("priority").isNotNull().alias("k1"),
            F.coalesce(F.col("priority"), F.lit(0)).alias("k2"),
            (-F.octet_length(pattern)).alias("k3"),
            F.col("id").alias("k4"),
        ]
        folded = fold(pattern)
        wild = folded.rlike("[%_]")
        # Backslashes are literal in rule patterns; LIKE uses them as the escape.
        pat = F.when(wild, F.concat(F.lit("%"), F.regexp_replace(folded, r"\\", r"\\\\"), F.lit("%"))).otherwise(folded)
    return rules.filter(pattern.isNotNull()).select(
        F.struct(*key, F.col("id").alias("rule_id"), "category", pat.alias("pat"), wild.alias("wild")).alias("r")
    )


def _with_rules(df: DataFrame, rules: DataFrame, mode: str, name: str = "_rules") -> DataFrame:
    """Attach the sorted rule list as the array column ``name``.

    It is an uncorrelated scalar subquery, computed once and shipped to every task with the plan.
    """
    return df.withColumn(name, _rule_structs(rules, mode).agg(F.sort_array(F.collect_list("r"))).scalar())


def _matches(desc: Column, r: Column) -> Column:
    return F.when(r["wild"], F.like(desc, r["pat"])).otherwise(desc.contains(r["pat"]))


def _winner(desc: Column, rules: str = "_rules") -> Column:
    """The first matching rule of the sorted list."""
    return F.get(F.filter(rules, lambda r: _matches(desc, r)), 0)


def _as_rows(win: Column, outer: bool) -> Column:
    """The winning rule as a generated column ``w``: one row, or none (``outer``: a null) when no rule matched."""
    one = F.array_compact(F.array(win))
    return (F.explode_outer(one) if outer else F.explode(one)).alias("w")


def current_debits(bank: DataFrame) -> DataFrame:
    return bank.filter(F.col("transaction_type") == "debit")


def classify_best_match(bank: DataFrame, rules: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Every current debit with the category of its best rule, or ``Unclassified``."""
    debits = _with_rules(current_debits(bank).withColumn("_desc", fold(F.col("description"))), rules, "best")
    # The winner comes out of a one-element generator, so a later filter on the
    # category stays above it instead of repeating the rule scan in the filter.
    won = debits.select(
        "id", "account_id", "transaction_date", "description", "amount", _as_rows(_winner(F.col("_desc")), outer=True)
    )
    return won.select(
        "id",
        "account_id",
        "transaction_date",
        "description",
        "amount",
        F.coalesce(F.col("w.category"), F.lit(cfg.unclassified)).alias("category"),
    )


def rule_coverage(bank: DataFrame, rules: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Per rule: the current debits it wins under the best-match order, and their absolute amount.

    Rules that never win are listed with zero, so the rule list can be pruned.
    """
    debits = _with_rules(current_debits(bank).withColumn("_desc", fold(F.col("description"))), rules, "best")
    won = debits.select("amount", _as_rows(_winner(F.col("_desc")), outer=False)).select(
        F.col("w.rule_id").alias("id"), "amount"
    )
    counts = won.groupBy("id").agg(F.count(F.lit(1)).alias("debits"), F.sum(F.abs("amount")).cast("decimal(22,2)").alias("total"))
    return rules.select("id", "description_pattern", "category", "priority").join(counts, "id", "left").select(
        "id",
        "description_pattern",
        "category",
        "priority",
        F.coalesce("debits", F.lit(0)).cast("bigint").alias("debits"),
        F.coalesce("total", F.lit(0).cast("decimal(22,2)")).alias("total"),
    )


def classify_all_matches(bank: DataFrame, rules: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """One row per (current debit, matching rule); unmatched debits get one ``Unclassified`` row.

    A debit matching three rules counts three times in any later sum; that is
    the point of this view (every category the debit could belong to).
    """
    return all_match_rows(bank, rules, cfg).select("id", "rule_id", "account_id", "transaction_date", "amount", "category")


def all_match_rows(bank: DataFrame, rules: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """``classify_all_matches`` with the debit's description kept, for listings."""
    debits = _with_rules(current_debits(bank).withColumn("_desc", fold(F.col("description"))), rules, "all")
    hits = F.filter("_rules", lambda r: _matches(F.col("_desc"), r))
    rows = debits.select(
        "id", "account_id", "transaction_date", "description", "amount", F.explode_outer(hits).alias("r")
    )
    return rows.select(
        "id",
        F.col("r.rule_id").alias("rule_id"),
        "account_id",
        "transaction_date",
        "description",
        "amount",
        F.coalesce(F.col("r.category"), F.lit(cfg.unclassified)).alias("category"),
    )


def pending_debits(bank: DataFrame, assignments: DataFrame) -> DataFrame:
    """Current debits with no stored category (a stored null category counts as stored)."""
    stored = assignments.select(F.col("transaction_id").alias("id"))
    return current_debits(bank).join(stored, "id", "left_anti").select("id", "account_id", "description")


def first_match(pending: DataFrame, rules: DataFrame) -> DataFrame:
    """Lowest-id rule whose lower-cased pattern is a literal substring of the lower-cased description.

    Only debits some rule matches get a row; the category is carried even when null.
    """
    won = with_first_match(pending, rules, "_won")
    return won.select(F.col("id").alias("transaction_id"), _as_rows(F.col("_won"), outer=False)).select(
        "transaction_id", F.col("w.category").alias("category")
    )


def with_first_match(rows: DataFrame, rules: DataFrame, name: str) -> DataFrame:
    """The rows with their first matching rule as the struct column ``name``, null if none matches. Also works on streams."""
    listed = _with_rules(rows.withColumn("_desc", F.lower(F.coalesce("description", F.lit("")))), rules, "first")
    return listed.select(*rows.columns, _winner(F.col("_desc")).alias(name))


def classify_first_match(bank: DataFrame, rules: DataFrame, assignments: DataFrame) -> DataFrame:
    """First-match categories for the debits still pending classification."""
    return first_match(pending_debits(bank, assignments), rules)


def classified_debits(assignments: DataFrame, bank: DataFrame) -> DataFrame:
    """Stored categories joined to their current bank rows; orphans are dropped."""
    b = bank.select(
        F.col("id").alias("transaction_id"), "account_id", "transaction_date", "description", "amount"
    )
    return assignments.select("transaction_id", "category").join(b, "transaction_id").select(
        "transaction_id", "account_id", "transaction_date", "description", "amount", "category"
    )


def reclassify_after_rule_changes(
    bank: DataFrame, rules_before: DataFrame, rules_after: DataFrame, cfg: ShopConfig = DEFAULT
) -> DataFrame:
    """Best-match category of every current debit under two rule lists, and whether it changed."""
    debits = current_debits(bank).withColumn("_desc", fold(F.col("description")))
    debits = _with_rules(debits, rules_before, "best", "_before")
    debits = _with_rules(debits, rules_after, "best", "_after")
    before = F.coalesce(_winner(F.col("_desc"), "_before")["category"], F.lit(cfg.unclassified))
    after = F.coalesce(_winner(F.col("_desc"), "_after")["category"], F.lit(cfg.unclassified))
    out = debits.select(
        "id", "account_id", before.alias("category_before"), after.alias("category_after")
    )
    return out.withColumn("changed", ~F.col("category_before").eqNullSafe(F.col("category_after")))
