"""Restated months, missing files and rejected lines, on rows made up for the tests and on whole landed tables."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shopledger.operators import books
from shopledger.plans import imports
from shopledger.sources import landing
from shopledger.sources.tables import SCHEMAS, read_table


def test_late_loads_change_only_the_present_total(spark):
    def sale(i, amount, loaded, when=date(2024, 1, 31), method="Dinheiro"):
        return (i, 1, 1, when, method, Decimal(amount), None, None, loaded)

    def movement(i, amount, loaded, text="A", kind="credit", when=date(2024, 1, 5)):
        return (i, 1, when, when, text, Decimal(amount), kind, None, loaded)

    in_time, late = datetime(2024, 2, 8, 23, 59, 59), datetime(2024, 2, 9)
    sales = [sale(1, 10, in_time), sale(2, 12, late, method="DINHEIRO "), sale(3, 5, late, date(2024, 2, 1))]
    bank = [
        movement(1, 7, in_time),
        movement(2, 7, late, "a "),  # the same movement again
        movement(3, -3, late, "B", "debit"),
        movement(4, -4, in_time, "C", "debit"),
        movement(5, 99, late, "D", when=None),
    ]
    found = books.restate_closed_months(
        spark.createDataFrame(sales, SCHEMAS["till_sales"]), spark.createDataFrame(bank, SCHEMAS["bank_movements"])
    )
    assert [tuple(row) for row in found.collect()] == [(1, "2024-01", *map(Decimal, (10, 12, 7, 7, 4, 7)))]


def test_gaps_between_nested_overlapping_and_touching_files(spark):
    def files(*spans):
        rows = [(g, date(2024, 1, a), date(2024, 1, b)) for g, a, b in spans]
        return spark.createDataFrame(rows, "g string, first_day date, last_day date")

    spans = [("a", 1, 10), ("a", 2, 4), ("a", 11, 12), ("a", 15, 15), ("a", 14, 16), ("a", 20, 21), (None, 3, 3), (None, 5, 6), ("b", 1, 1)]
    want = {("a", 13, 13, 1), ("a", 17, 19, 3), (None, 4, 4, 1)}
    for given in (spans, spans * 2):  # copies of files change nothing
        found = books.uncovered_days(files(*given), ["g"]).collect()
        assert {(row.g, row.gap_start.day, row.gap_end.day, row.days) for row in found} == want and len(found) == len(want)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_missing_days_are_those_no_file_covers(spark, root):
    bank, _ = landing.bank_statement_rows(read_table(spark, root, "statement_files"))
    spans, covered = defaultdict(list), defaultdict(set)
    for row in bank.select("account_id", "file_id", "movement_date").collect():
        spans[row.account_id, row.file_id].append(row.movement_date)
    for (account, _), days in spans.items():
        covered[account] |= {min(days) + timedelta(n) for n in range((max(days) - min(days)).days + 1)}
    want = {
        (account, min(days) + timedelta(n))
        for account, days in covered.items()
        for n in range((max(days) - min(days)).days)
        if min(days) + timedelta(n) not in days
    }
    found = [row for row in imports.find_missing_files(spark, root).collect() if row.kind == "bank"]
    assert {(row.account_id, row.gap_start + timedelta(n)) for row in found for n in range(row.days)} == want
    assert sum(row.days for row in found) == len(want)


def test_rejected_workbook_rows_name_the_first_reason(spark):
    # sheet, row, date text, method, amount text, amount number
    cells = [
        (1, 1, "Data", "Método", "Valor", None),
        (1, 2, "01-02-2024", "Dinheiro", "1,00", None),
        (1, 3, "31-02-2024", None, "x", None),
        (1, 4, "01-02-2024", " ", "x", None),
        (1, 5, "2024-02-01", "MB WAY", "x", None),
        (1, 6, None, None, " ", None),
        (2, 7, None, "other sheet", None, None),
    ]
    rows = [(i, "/a/Vendas.xlsx", 1, 1, sheet, no, None, when, None, method, text, n, None) for i, (sheet, no, when, method, text, n) in enumerate(cells)]
    parsed = landing.parse_workbook_rows(spark.createDataFrame(rows, SCHEMAS["workbook_rows"]))
    empty = SCHEMAS["statement_files"]
    none = spark.createDataFrame([], empty)
    found = landing.rejected_lines(landing.parse_bank_lines(none), landing.parse_terminal_lines(none), parsed).collect()
    assert {(row.source_id, row.line_no, row.reason, row.content) for row in found} == {
        (2, 3, "date", None), (3, 4, "method", None), (4, 5, "amount", None)
    }


def test_balance_breaks_of_made_up_statements(spark):
    def lines(file_id, *rows):
        return [(file_id, "s.csv", i, 1, date(2024, 1, day), amount and Decimal(amount), bal and Decimal(bal)) for i, (day, amount, bal) in enumerate(rows, 5)]

    rows = lines(1, (1, 5, 100), (2, 10, 110), (3, -20, 70), (3, 1, 71))  # 20 more left than line 7 says
    rows += lines(2, (3, 4, 114), (2, 10, 110), (1, 5, 100))  # newest first, adds up
    rows += lines(3, (3, 5, 114), (2, 10, 110), (1, 5, 100))  # newest first, the top line is wrong
    rows += lines(4, (1, 5, 100), (2, 10, None), (3, 10, 500), (4, 1, 502))  # no balance: not bridged
    rows += lines(5, (1, 5, 100))
    schema = "file_id long, path string, line_no int, account_id long, movement_date date, amount decimal(12,2), balance decimal(12,2)"
    found = books.statement_balance_breaks(spark.createDataFrame(rows, schema)).collect()
    assert {(r.file_id, r.line_no, int(r.balance_change), int(r.unexplained)) for r in found} == {(1, 7, -40, -20), (3, 5, 4, -1), (4, 8, 2, 1)}


def test_balance_breaks_of_landed_statements(spark, root):
    parsed = landing.parse_bank_lines(read_table(spark, root, "statement_files"))
    files = defaultdict(list)
    for row in landing.bank_rows(parsed, "balance").collect():
        files[row.file_id].append(row)
    want = set()
    for rows in files.values():
        rows.sort(key=lambda row: row.line_no)
        if rows[0].movement_date > rows[-1].movement_date:
            rows.reverse()
        for before, row in zip(rows, rows[1:]):
            if None not in (before.balance, row.balance) and row.balance - before.balance != row.amount:
                want.add((row.file_id, row.line_no, row.balance - before.balance - row.amount))
    found = imports.audit_statement_balances(spark, root).collect()
    assert {(row.file_id, row.line_no, row.unexplained) for row in found} == want and len(found) == len(want)
