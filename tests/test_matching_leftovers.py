"""Sales and credits left over after matching, against a per-key count by hand. All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from shopledger.operators import expenses, matching

SALES = "id long, account_id long, sale_date date, amount decimal(12,2)"
BANK = "id long, account_id long, transaction_date date, amount decimal(12,2), transaction_type string"


def _day(n):
    return dt.date(2025, 1, n)


def _left(own, other):
    """Of each key's ids in order, those beyond the number of partners."""
    ids, partners = defaultdict(list), defaultdict(int)
    for i, *key in sorted(own):
        ids[tuple(key)].append(i)
    for _, *key in other:
        partners[tuple(key)] += None not in key
    return sorted(i for key, found in ids.items() for i in found[partners[key] :])


def test_leftovers_equal_a_count_by_key(spark):
    r = random.Random(3)
    # Ids far apart, so that groups reach over several blocks of ids.
    row = lambda i, days: (i * 50_000, r.randint(1, 2), r.choice(days), Decimal(r.randint(1, 3)))
    sales = [row(i, [_day(1), _day(2), _day(3)]) for i in range(1, 60)]
    credits = [row(i, [_day(1), _day(2), _day(4), None]) for i in range(1, 60)]
    s, b = spark.createDataFrame(sales, SALES), spark.createDataFrame([(*c, "credit") for c in credits], BANK)
    assert sorted(x.sale_id for x in matching.unmatched_sales(s, b).collect()) == _left(sales, credits)
    days = {(a, d) for _, a, d, _ in sales}
    on_sale_days = [c for c in credits if (c[1], c[2]) in days]
    assert sorted(x.bank_id for x in matching.unmatched_credits(s, b).collect()) == _left(on_sale_days, sales)
    firsts = {}
    for i, *key in sorted(credits):
        firsts.setdefault(tuple(key), i)
    want = sorted(i for i, *key in credits if firsts[tuple(key)] != i)
    assert sorted(x.bank_id for x in matching.duplicate_credits(b).collect()) == want


def test_rows_that_counts_settle_are_not_ranked(spark):
    sales = spark.createDataFrame([(i, 1, _day(i), Decimal(i)) for i in range(1, 9)], SALES)
    bank = spark.createDataFrame([(i, 1, _day(i), Decimal(i), "credit") for i in range(1, 5)], BANK)
    left = matching.unmatched_sales(sales, bank)
    assert sorted(x.sale_id for x in left.collect()) == [5, 6, 7, 8]
    final = left._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Final Plan" in final and "Window" not in final


def test_monthly_sums_give_the_totals_of_single_debits(spark):
    rows = [(a, c, d, Decimal(-n)) for n, (a, c, d) in enumerate([(1, "x", _day(1)), (1, "x", _day(9)), (1, None, _day(2)), (2, "y", None)] * 3)]
    debits = spark.createDataFrame(rows, "account_id long, category string, transaction_date date, amount decimal(12,2)")
    for report in (expenses.debit_summary_by_category, expenses.category_month_pivot):
        assert sorted(map(str, report(expenses.monthly_category_sums(debits)).collect())) == sorted(map(str, report(debits).collect()))
