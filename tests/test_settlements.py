"""Tracing takings to the bank, against plain loops and hand-worked ledgers. All rows are made up for the tests."""

import random
import re
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

from shopledger.operators import settlements
from shopledger.operators.ranks import ranked

D0 = date(2024, 3, 1)


def day(n):
    return D0 + timedelta(days=n)


BANK = "id long, account_id long, transaction_date date, description string, amount decimal(12,2), transaction_type string"
TERMINAL = "id long, account_id long, data date, tpa_number string, montante decimal(12,2), montante_liquido decimal(12,2)"
SALES = "id long, account_id long, shop_id long, sale_date date, payment_method string, amount decimal(12,2)"


def test_ranks_in_id_blocks_equal_plain_ranks(spark):
    r = random.Random(1)
    ids = r.sample([*range(300), *range(65_500, 65_600), *range(1 << 33, (1 << 33) + 50)], 400)
    rows = [(i, r.choice([None, "a", "b"]), r.choice([1, None])) for i in ids]
    seen, want = Counter(), set()
    for row in sorted(rows):
        seen[row[1:]] += 1
        want.add((*row, seen[row[1:]]))
    found = ranked(spark.createDataFrame(rows, "id long, g string, h int"), ["g", "h"], "id", "k").collect()
    assert {tuple(row) for row in found} == want and len(found) == len(rows)


def pay_latest(sales, credits):
    """Each credit in day and id order takes the latest unpaid sale of its account and amount."""
    unpaid, paid = list(sales), {}
    for _, account, amount, when in sorted(credits, key=lambda c: (c[3], c[0])):
        open_sales = [s for s in unpaid if s[1:3] == (account, amount) and s[3] <= when]
        if open_sales:
            latest = max(open_sales, key=lambda s: (s[3], s[0]))
            unpaid.remove(latest)
            paid[latest[0]] = when
    return paid


def test_credits_pay_the_latest_open_sale(spark):
    r, schema = random.Random(2), "id long, account_id long, amount decimal(12,2), day date"

    def draw(n, ids):
        return [(i, r.choice([1, 2]), Decimal(r.choice([5, 5, 5, 7])), day(r.randint(0, 25))) for i in r.sample(range(ids), n)]

    for n_sales, n_credits, ids in ((200, 180, 400), (60, 150, 200_000)):
        sales, credits = draw(n_sales, ids), draw(n_credits, ids)
        found = settlements.paid_latest_first(spark.createDataFrame(sales, schema), spark.createDataFrame(credits, schema))
        assert {row.sale_id: row.banked_on for row in found.collect()} == pay_latest(sales, credits)


def traced(spark, terminal, bank):
    rows = settlements.trace_terminal_settlements(spark.createDataFrame(terminal, TERMINAL), spark.createDataFrame(bank, BANK))
    return rows


def test_settlements_pay_the_latest_terminal_day_they_fit(spark):
    ten, nine = Decimal(10), Decimal(9)
    terminal = [
        (1, 1, day(0), "0031", ten, nine),
        (2, 1, day(2), "31", ten, nine),  # same number without zeros, later day
        (3, 1, day(2), "77", nine, nine),  # equal gross and net
        (4, 1, day(5), "77", nine, None),
        (5, 2, day(0), "31", ten, nine),  # other account
        (6, 1, day(3), "000", ten, ten),
    ]
    bank = [
        (1, 1, day(4), "00031 POS VENDAS", nine, "credit"),  # pays row 2, not row 1
        (2, 1, day(1), "REF 5 0031 POS VENDAS", ten, "credit"),  # several numbers; pays row 1
        (3, 1, day(3), "31 77 POS VENDAS", nine, "credit"),  # fits rows 2 and 3 of one day and pays both
        (4, 1, day(9), "77 POS VENDAS", nine, "debit"),  # no credit
        (5, 2, day(9), "131 POS VENDAS", ten, "credit"),  # 31 is only part of the number
        (6, 1, None, "77 POS VENDAS", nine, "credit"),
        (7, 1, day(3), "0 POS VENDAS", ten, "credit"),
    ]
    found = {row.terminal_row_id: (row.credited_date, row.days) for row in traced(spark, terminal, bank).collect()}
    assert found == {1: (day(1), 1), 2: (day(3), 1), 3: (day(3), 1), 4: (None, None), 5: (None, None), 6: (day(3), 0)}


def pay_terminals(terminal, bank):
    """Each settlement pays the latest terminal day it fits; the first one to pay a row's gross or net counts."""
    credited = {}
    for _, account, when, text, amount, kind in bank:
        if kind != "credit" or when is None or account is None or "POS VENDAS" not in (text or ""):
            continue
        named = {n.lstrip("0") or "0" for n in re.findall("[0-9]+", text)}
        fits = [
            t for t in terminal
            if t[1] == account and t[2] and t[2] <= when and t[3] and (t[3].lstrip("0") or "0") in named and amount is not None and amount in t[4:]
        ]
        for t in fits:
            if t[2] == max(f[2] for f in fits):
                credited[t[0]] = min(when, credited.get(t[0], when))
    return credited


def test_settlements_of_odd_rows_equal_a_plain_loop(spark):
    r = random.Random(3)
    amounts = [Decimal(5), Decimal(6), Decimal(7), None]
    terminal = [
        (i, r.choice([1, 1, 2, None]), r.choice([day(r.randint(0, 9)), None]) if i % 9 == 0 else day(r.randint(0, 9)), number, r.choice(amounts), r.choice(amounts))
        for i, number in enumerate(r.choices(["31", "0031", "32", "0", "000", None], k=90))
    ]
    texts = ["0031 POS VENDAS", "31 POS VENDAS 32 0031", "POS VENDAS 00", "32 POS VENDAS 31 0 99", "POS VENDAS", "31", None]
    bank = [
        (i, r.choice([1, 1, 2, None]), r.choice([day(r.randint(0, 14)), day(r.randint(0, 14)), None]), r.choice(texts), r.choice(amounts), r.choice(["credit", "credit", "debit"]))
        for i in range(150)
    ]
    found = traced(spark, terminal, bank).collect()
    assert len(found) == len(terminal)
    assert {row.terminal_row_id: row.credited_date for row in found if row.credited_date} == pay_terminals(terminal, bank)


def test_a_shop_is_settled_only_when_all_its_terminals_are(spark):
    ten = Decimal(10)
    terminal = [(1, 1, day(0), "31", ten, ten), (2, 1, day(0), "32", ten, ten), (3, 1, day(31), "31", ten, ten), (4, 1, day(0), "33", ten, ten)]
    bank = [(1, 1, day(2), "31 POS VENDAS", ten, "credit"), (2, 1, day(5), "33 POS VENDAS", ten, "credit")]
    shops = spark.createDataFrame([(1, ["0031", "32"]), (2, ["33"]), (3, None)], "shop_id long, terminals array<string>")
    sales = [
        (1, 1, 1, day(0), "Cartão Débito", ten),  # terminal 32 was never credited
        (2, 1, 2, day(0), "CARTÃO DÉBITO ", ten),
        (3, 1, 3, day(31), "cartao debito", ten),  # no terminal
        (4, 1, 2, day(0), "Dinheiro", ten),
    ]
    found = settlements.settlement_lag(spark.createDataFrame(sales, SALES), traced(spark, terminal, bank), shops)
    assert {row.month: tuple(row)[2:] for row in found.collect()} == {"2024-03": (2, 1, 5.0, 5), "2024-04": (1, 0, None, None)}


def test_every_sale_finds_its_way_to_the_bank(spark):
    ten, nine = Decimal(10), Decimal(9)
    terminal = [(1, 1, day(0), "31", ten, nine)]
    bank = [
        (1, 1, day(1), "31 POS VENDAS", nine, "credit"),
        (2, 1, day(0), "DEPOSITO", nine, "credit"),
        (3, 1, day(4), " deposito ", nine, "credit"),
        (4, 1, day(6), "TRF MB WAY", ten, "credit"),
        (5, 1, day(7), "Deposito numerario", ten, "credit"),
        (6, 1, day(7), "TRF", ten, "debit"),
    ]
    shops = spark.createDataFrame([(1, ["31"])], "shop_id long, terminals array<string>")
    sales = [
        (1, 1, 1, day(0), " DINHEIRO", ten),  # after the deposit of its own day
        (2, 1, 1, day(4), "Dinheiro", ten),
        (3, 1, 1, day(0), "Cartão Débito", ten),
        (4, 1, 1, day(0), "MB WAY", ten),
        (5, 1, 1, day(6), "Transferência", ten),  # the latest sale of the amount is paid first
    ]
    found = settlements.trace_sales_to_bank(
        spark.createDataFrame(sales, SALES), spark.createDataFrame(bank, BANK), traced(spark, terminal, bank), shops
    )
    got = {row.sale_id: (row.banked_on, row.days) for row in found.collect()}
    assert got == {1: (day(4), 4), 2: (None, None), 3: (day(1), 1), 4: (None, None), 5: (day(6), 0)}


def test_sales_without_a_day_method_or_account_stay_in_the_trace(spark):
    ten = Decimal(10)
    bank = [(1, 1, day(3), "DEPOSITO", ten, "credit"), (2, None, day(3), "DEPOSITO", ten, "credit"), (3, 1, None, "TRF", ten, "credit")]
    shops = spark.createDataFrame([(1, ["31"])], "shop_id long, terminals array<string>")
    sales = [
        (1, 1, 1, None, "Dinheiro", ten),
        (2, None, 1, day(0), "Dinheiro", ten),
        (3, 1, 1, day(0), None, ten),
        (4, 1, 1, day(0), "Dinheiro", None),
    ]
    for credits in (spark.createDataFrame(bank, BANK), settlements.dated_credits(spark.createDataFrame(bank, BANK))):
        found = settlements.trace_sales_to_bank(spark.createDataFrame(sales, SALES), credits, traced(spark, [], bank), shops)
        assert sorted((row.sale_id, row.banked_on) for row in found.collect()) == [(1, None), (2, None), (3, None), (4, day(3))]
