"""Laws and brute-force checks over the shared tables (a regular scale and the odd one)."""

import os
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest
from compare import diff, spark_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopledger.operators import ledger, matching, upserts
from shopledger.plans import reports

ROOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=ROOTS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_upserts_are_idempotent(spark, root):
    for merge, current in (
        (upserts.upsert_bank_movements, reports.current_bank),
        (upserts.upsert_till_sales, reports.current_sales),
        (upserts.upsert_terminal_movements, reports.current_terminal),
    ):
        once = current(spark, root)
        assert diff(spark_rows(merge(once)), spark_rows(once)) is None


def test_matching_conserves_sales_and_uses_credits_once(spark, root):
    sales, bank = reports.current_sales(spark, root), reports.current_bank(spark, root)
    pairs = matching.match_sales_to_credits(sales, bank)
    assert pairs.count() == pairs.select("sale_id").distinct().count() == pairs.select("bank_id").distinct().count()
    assert pairs.count() + matching.unmatched_sales(sales, bank).count() == sales.count()


def test_ledger_total_equals_final_balances(spark, root):
    led = reports.sales_vs_deposits(spark, root)
    totals = ledger.ledger_totals(led)
    last = led.filter(F.col("date") == F.lit(reports.RANGE_END)).select(
        "account_id", (F.col("card_balance") + F.col("cash_balance")).alias("final")
    )
    bad = totals.join(last, "account_id").filter(F.col("final") != F.col("total_diff"))
    assert bad.count() == 0


def _current_frames(spark, root):
    bank = reports.current_bank(spark, root).toPandas()
    sales = reports.current_sales(spark, root).toPandas()
    term = reports.current_terminal(spark, root).toPandas()
    shops = pd.read_parquet(os.path.join(root, "shops.parquet"))
    return bank, sales, term, shops


def test_nearest_fee_match_against_brute_force(spark, root):
    bank, _, term, shops = _current_frames(spark, root)
    terms = defaultdict(set)
    for s in shops.itertuples():
        for t in s.terminals if s.terminals is not None else []:
            terms[s.account_id].add(t)
    expected = []
    for b in bank.itertuples():
        desc = b.description or ""
        if not any(f"00{t} POS" in desc for t in terms.get(b.account_id, ())):
            continue
        cands = term[
            (term.account_id == b.account_id) & (term.data == b.transaction_date) & term.montante_liquido.notna()
        ]
        fee = Decimal("0.00")
        if b.transaction_date is not None and len(cands):
            best = min(cands.itertuples(), key=lambda c: (abs(c.montante_liquido - b.amount), c.id))
            fee = best.tsc if best.tsc is not None and not pd.isna(best.tsc) else Decimal("0.00")
        expected.append(
            dict(
                bank_id=b.id,
                account_id=b.account_id,
                date=b.transaction_date,
                description=b.description,
                amount=b.amount,
                tsc=fee,
                credited_date=b.transaction_date,
            )
        )
    got = reports.nearest_fee_match(spark, root)
    assert diff(spark_rows(got), (got.columns, expected)) is None


def test_deposit_cash_sales_against_brute_force(spark, root):
    bank, sales, _, _ = _current_frames(spark, root)
    deps = bank[
        (bank.transaction_type == "credit")
        & (bank.description.str.strip(" ").str.upper() == "DEPOSITO")
        & bank.transaction_date.notna()
    ]
    cash = sales[sales.payment_method == "Dinheiro"]
    expected = []
    for dep in deps.itertuples():
        earlier = deps[(deps.account_id == dep.account_id) & (deps.transaction_date < dep.transaction_date)]
        prev = earlier.transaction_date.max() if len(earlier) else None
        mine = cash[(cash.account_id == dep.account_id) & (cash.sale_date < dep.transaction_date)]
        if prev is not None:
            mine = mine[mine.sale_date >= prev]
        for s in mine.itertuples():
            expected.append(
                dict(
                    deposit_id=dep.id,
                    account_id=dep.account_id,
                    deposit_date=dep.transaction_date,
                    sale_id=s.id,
                    sale_date=s.sale_date,
                    amount=s.amount,
                )
            )
    got = reports.deposit_cash_sales(spark, root)
    assert diff(spark_rows(got), (got.columns, expected)) is None


def test_results_survive_repartitioning(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    sales, bank = reports.current_sales(spark, root), reports.current_bank(spark, root)
    a = matching.unmatched_credits(sales, bank)
    b = matching.unmatched_credits(sales.repartition(3, "id"), bank.repartition(5))
    assert diff(spark_rows(a), spark_rows(b)) is None


amounts = st.sampled_from([Decimal("1.00"), Decimal("2.50"), Decimal("2.50"), Decimal("10.01")])
days = st.integers(min_value=1, max_value=3)


@settings(max_examples=15, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sales=st.lists(st.tuples(st.integers(1, 2), days, amounts), max_size=12),
    credits=st.lists(st.tuples(st.integers(1, 2), st.one_of(st.none(), days), amounts), max_size=12),
)
def test_matching_equals_greedy_loop(spark, sales, credits):
    import datetime as dt

    def day(n):
        return None if n is None else dt.date(2025, 1, n)

    s_rows = [(i + 1, a, day(dd), amt) for i, (a, dd, amt) in enumerate(sales)]
    c_rows = [(i + 100, a, day(dd), amt) for i, (a, dd, amt) in enumerate(credits)]
    used, pairs = set(), set()
    for sid, acc, dd, amt in s_rows:
        for cid, cacc, cd, camt in c_rows:
            if cid not in used and cacc == acc and cd == dd and camt == amt:
                used.add(cid)
                pairs.add((sid, cid))
                break
    s_df = spark.createDataFrame(s_rows, "id long, account_id long, sale_date date, amount decimal(12,2)")
    b_df = spark.createDataFrame(
        [(cid, acc, dd, amt, "credit") for cid, acc, dd, amt in c_rows],
        "id long, account_id long, transaction_date date, amount decimal(12,2), transaction_type string",
    )
    got = {(r["sale_id"], r["bank_id"]) for r in matching.match_sales_to_credits(s_df, b_df).collect()}
    assert got == pairs


def test_incremental_merge_equals_full_merge(spark, root):
    """Merging later loads into the current table gives the same table as merging the whole log."""
    for name, merge in (
        ("bank_movements", upserts.upsert_bank_movements),
        ("till_sales", upserts.upsert_till_sales),
        ("terminal_movements", upserts.upsert_terminal_movements),
    ):
        log = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        cut = log.approxQuantile("id", [0.6], 0.0)[0]
        early, late = log.filter(F.col("id") <= cut), log.filter(F.col("id") > cut)
        incremental = merge(merge(early).unionByName(late))
        assert diff(spark_rows(incremental), spark_rows(merge(log))) is None, name
