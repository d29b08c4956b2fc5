"""Chart data of a span of months equals plain sums over the rows of that span."""

import os
from collections import defaultdict

import pytest

from shopledger.__main__ import main
from shopledger.plans import jobs, reports


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_charts_see_only_their_months(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    points = defaultdict(list)
    for row in jobs.export_period_charts(spark, root, "2024-02", "2024-05").collect():
        points[row.chart].append(row)
    inside = [f"2024-0{m}" for m in range(2, 6)]

    sums = defaultdict(int)
    for row in reports.current_bank(spark, root).filter("transaction_date is not null").collect():
        if f"{row.transaction_date:%Y-%m}" in inside:
            sums[row.account_id, f"{row.transaction_date:%Y-%m}", row.transaction_type] += row.amount
    debits = {(a, m): float(abs(total)) for (a, m, kind), total in sums.items() if kind == "debit"}
    assert {(p.account_id, p.x): p.value for p in points["monthly_debits"]} == pytest.approx(debits)

    averages = [p for p in points["debit_vs_credit_rolling"] if p.series == "debit_avg"]
    months = defaultdict(list)
    for account, month in sorted({key[:2] for key in sums}):
        months[account].append(month)
    assert len(averages) == sum(map(len, months.values()))
    for p in averages:
        at = months[p.account_id].index(p.x)
        last = [debits.get((p.account_id, m), 0) for m in months[p.account_id][at - 2 : at + 1]] if at > 1 else None
        assert p.value == (pytest.approx(sum(last) / 3) if last else None)

    sold = sorted(float(s.amount) for s in reports.current_sales(spark, root).collect() if s.sale_date and f"{s.sale_date:%Y-%m}" in inside)
    assert sorted(p.value for p in points["daily_reconciliation"] if p.series == "sales") == sold
    assert {p.x for p in points["stacked_debit_categories"]} <= set(inside)
    assert all(p.value >= 0 for p in points["debit_categories_top10"])


def test_an_unknown_setting_is_refused(capsys):
    with pytest.raises(SystemExit):
        main(["export_period_charts", "anywhere", "--set", "month=2024-01"])
    assert "no setting month" in capsys.readouterr().err
