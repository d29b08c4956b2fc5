"""A small shop worked through by hand: ledger, deposits, matching, classification, reports.

All rows below are made up for the test. Expected values were worked out by hand
from the rules each operator documents.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.operators import classify, expenses, ledger, matching, rules

D = Decimal
d = dt.date
ACC = 1

# Rules of a made-up bakery, in id order: (pattern, category). The sixth repeats the fifth.
BAKERY_RULES = [
    ("FARINHA", "Flour"),
    ("VILA", "Town"),
    ("FORNO D", "Ovens"),
    ("AGUAS DA VILA", "Water"),
    ("VIDR", "Glass"),
    ("VIDR", "Glass"),
    ("SEGURO", "Insurance"),
]


@pytest.fixture(scope="module")
def shop(spark):
    sales = spark.createDataFrame(
        [
            (1, ACC, 1, d(2025, 11, 27), "Dinheiro", D("40.00")),
            (2, ACC, 1, d(2025, 11, 28), "Dinheiro", D("100.00")),
            (3, ACC, 1, d(2025, 11, 30), "Dinheiro", D("50.00")),
            (4, ACC, 1, d(2025, 12, 1), "Dinheiro", D("80.00")),
            (5, ACC, 1, d(2025, 12, 1), "Cartão Débito", D("200.00")),
            (6, ACC, 1, d(2025, 12, 2), "Dinheiro", D("60.00")),
            (7, ACC, 1, d(2025, 12, 2), "Cartão Débito", D("120.00")),
            (8, ACC, 1, d(2025, 12, 2), "MB WAY", D("30.00")),
            (9, ACC, 1, d(2025, 12, 4), "Dinheiro", D("70.00")),
        ],
        "id long, account_id long, shop_id long, sale_date date, payment_method string, amount decimal(12,2)",
    )
    bank_rows = [
        (1, d(2025, 11, 28), "DEPOSITO", D("40.00")),
        (2, d(2025, 12, 1), "00992577 POS VENDAS", D("198.00")),
        (3, d(2025, 12, 2), "00992577 POS VENDAS", D("120.00")),
        (4, d(2025, 12, 2), "TRF RECEBIDA", D("120.00")),
        (5, d(2025, 12, 2), "DEPOSITO", D("225.00")),
        (6, d(2025, 12, 5), "DEPOSITO", D("70.00")),
        (7, d(2025, 12, 1), "FORNO DO BAIRRO FARINHA", D("-50.00")),
        (8, d(2025, 12, 2), "AGUAS DA VILA FATURA", D("-100.00")),
        (9, d(2025, 12, 3), "VIDRACEIRO LUZ", D("-30.00")),
        (10, d(2025, 12, 4), "LEVANTAMENTO", D("-20.00")),
    ]
    bank = spark.createDataFrame(
        [(i, ACC, t, t, desc, a, "debit" if a < 0 else "credit") for i, t, desc, a in bank_rows],
        "id long, account_id long, movement_date date, transaction_date date, description string, "
        "amount decimal(12,2), transaction_type string",
    )
    terminal = spark.createDataFrame(
        [
            (1, ACC, d(2025, 12, 1), "992577", D("200.00"), "C", D("2.00"), D("198.00")),
            (2, ACC, d(2025, 12, 2), "992577", D("120.00"), "C", D("1.20"), D("118.80")),
        ],
        "id long, account_id long, data date, tpa_number string, montante decimal(12,2), dc string, "
        "tsc decimal(12,2), montante_liquido decimal(12,2)",
    )
    shops = spark.createDataFrame([(1, ACC, ["992577"])], "shop_id long, account_id long, terminals array<string>")
    rule_df = spark.createDataFrame(
        [(i + 1, p, c, None) for i, (p, c) in enumerate(BAKERY_RULES)],
        "id long, description_pattern string, category string, priority int",
    )
    return sales, bank, terminal, shops, rule_df


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_daily_ledger(shop):
    sales, bank, terminal, _, _ = shop
    led = _by(ledger.sales_vs_deposits(sales, bank, terminal, d(2025, 12, 1), d(2025, 12, 5)), "date")
    expected = {
        # date: sales_card, sales_cash, bank_pos, bank_deposit, diff_card, cash_before_deposit, diff_cash,
        #       diff_total, card_balance, cash_balance, card_balance_with_fee
        d(2025, 12, 1): (200, 80, 198, 0, -2, None, None, -2, -2, 0, 0),
        d(2025, 12, 2): (120, 60, 120, 225, 0, 230, -5, -5, -2, -5, "-0.80"),
        d(2025, 12, 3): (0, 0, 0, 0, 0, None, None, 0, -2, -5, -2),
        d(2025, 12, 4): (0, 70, 0, 0, 0, None, None, 0, -2, -5, -2),
        d(2025, 12, 5): (0, 0, 0, 70, 0, 130, -60, -60, -2, -65, -2),
    }
    cols = [
        "sales_card",
        "sales_cash",
        "bank_pos",
        "bank_deposit",
        "diff_card",
        "cash_before_deposit",
        "diff_cash",
        "diff_total",
        "card_balance",
        "cash_balance",
        "card_balance_with_fee",
    ]
    for day, values in expected.items():
        got = led[day]
        for c, v in zip(cols, values):
            assert got[c] == (None if v is None else D(str(v))), (day, c)
    assert led[d(2025, 12, 1)]["deposit_note"] == "Inclui dinheiro desde depósito anterior (2025-11-28)"
    assert all(led[x]["deposit_note"] is None for x in led if x != d(2025, 12, 1))
    assert led[d(2025, 12, 1)]["day_name"] == "Mon"


def test_ledger_totals_and_law(shop):
    sales, bank, terminal, _, _ = shop
    led = ledger.sales_vs_deposits(sales, bank, terminal, d(2025, 12, 1), d(2025, 12, 5))
    t = ledger.ledger_totals(led).first()
    assert (t["total_sales"], t["total_credits"], t["total_diff"]) == (D("530"), D("295"), D("-67"))
    last = led.orderBy(F.desc("date")).first()
    assert last["card_balance"] + last["cash_balance"] == t["total_diff"]


def test_opening_cash(shop):
    sales, bank, _, _, _ = shop
    o = ledger.opening_cash(sales, bank, d(2025, 12, 1)).first()
    assert (o["previous_deposit_date"], o["opening_cash"]) == (d(2025, 11, 28), D("150.00"))
    none_before = ledger.opening_cash(sales, bank, d(2025, 11, 28)).first()
    assert (none_before["previous_deposit_date"], none_before["opening_cash"]) == (d(1900, 1, 1), D("40.00"))


def test_matching(shop):
    sales, bank, _, _, _ = shop
    pairs = matching.match_sales_to_credits(sales, bank).collect()
    assert [(r["sale_id"], r["bank_id"]) for r in pairs] == [(7, 3)]
    assert sorted(r["sale_id"] for r in matching.unmatched_sales(sales, bank).collect()) == [1, 2, 3, 4, 5, 6, 8, 9]
    assert sorted(r["bank_id"] for r in matching.unmatched_credits(sales, bank).collect()) == [1, 2, 4, 5]
    assert [r["bank_id"] for r in matching.duplicate_credits(bank).collect()] == [4]
    counts = matching.reconciliation_counts(sales, bank).first()
    assert (counts["unmatched_sales"], counts["unmatched_credits"], counts["duplicate_credits"]) == (8, 4, 1)
    monthly = _by(matching.monthly_reconciliation(sales, bank), "month")
    assert (monthly["2025-11"]["sales_total"], monthly["2025-11"]["bank_total"], monthly["2025-11"]["difference"]) == (
        D("190"),
        D("40"),
        D("150"),
    )
    assert (monthly["2025-12"]["sales_total"], monthly["2025-12"]["bank_total"], monthly["2025-12"]["difference"]) == (
        D("560"),
        D("733"),
        D("-173"),
    )


def test_fees_and_deposits(shop):
    sales, bank, terminal, shops, _ = shop
    fees = _by(ledger.nearest_fee_match(bank, terminal, shops), "bank_id")
    assert set(fees) == {2, 3}
    assert (fees[2]["tsc"], fees[3]["tsc"]) == (D("2.00"), D("1.20"))
    brk = _by(ledger.deposit_breakdown(sales, bank, terminal, d(2022, 1, 1)), "deposit_id")
    assert (brk[5]["total_cash"], brk[5]["diff"], brk[5]["needs_review"]) == (D("230"), D("-5"), False)
    assert (brk[6]["total_cash"], brk[6]["diff"], brk[6]["needs_review"]) == (D("130"), D("-60"), True)
    assert brk[6]["previous_deposit_date"] == d(2025, 12, 2) and brk[1]["previous_deposit_date"] is None
    assert brk[5]["total_tsc"] == D("1.20") and brk[5]["total_sales_amount"] == D("680.00")
    pairs = ledger.deposit_cash_sales(sales, bank).collect()
    assert sorted((r["deposit_id"], r["sale_id"]) for r in pairs) == [(1, 1), (5, 2), (5, 3), (5, 4), (6, 6), (6, 9)]


def test_three_classifiers_disagree(shop, spark):
    _, bank, _, _, rule_df = shop
    empty = spark.createDataFrame([], "transaction_id long, category string, classified_at timestamp")
    first = {r["transaction_id"]: r["category"] for r in classify.classify_first_match(bank, rule_df, empty).collect()}
    assert first == {7: "Flour", 8: "Town", 9: "Glass"}
    best = {r["id"]: r["category"] for r in classify.classify_best_match(bank, rule_df).collect()}
    assert best == {7: "Flour", 8: "Water", 9: "Glass", 10: "Unclassified"}
    every = classify.classify_all_matches(bank, rule_df)
    assert every.count() == 7
    assert every.agg(F.sum("amount")).first()[0] == D("-380.00")
    share = _by(expenses.expense_category_share(classify.classify_best_match(bank, rule_df), None, None), "category")
    assert {c: round(v["percent"], 6) for c, v in share.items()} == {
        "Water": 50.0,
        "Flour": 25.0,
        "Glass": 15.0,
        "Unclassified": 10.0,
    }
    assert share["Water"]["band"] == "high" and share["Flour"]["band"] == "medium"
    assert share["Water"]["total_expenses"] == D("200.00") and share["Flour"]["total_tx"] == 4


def test_wildcards_priorities_and_blanks(spark):
    # Made-up rules and descriptions exercising LIKE wildcards, priorities, accents and backslashes.
    rule_df = spark.createDataFrame(
        [
            (1, "DD %ALARMES", "Alarme", None),
            (2, "100%_FIBRA", "Internet", None),
            (3, "agua", "Água", 5),
            (4, "ÁGUA E SANEAMENTO", "Água2", 1),
            (5, "a\\b", "Barra", None),
            (6, "CHEQUE", None, None),
        ],
        "id long, description_pattern string, category string, priority int",
    )
    bank = spark.createDataFrame(
        [
            (1, "DD VIGIA ALARMES 123", "debit"),
            (2, "100FIBRA", "debit"),
            (3, "PAG 100%_FIBRA", "debit"),
            (4, "PAGAMENTO AGUA E SANEAMENTO", "debit"),
            (5, "xa\\by", "debit"),
            (6, "CHEQUE 1", "debit"),
            (7, None, "debit"),
            (8, "DD VIGIA ALARMES", "credit"),
        ],
        "id long, description string, transaction_type string",
    ).withColumn("account_id", F.lit(1)).withColumn("transaction_date", F.lit(None).cast("date")).withColumn(
        "amount", F.lit(-1).cast("decimal(12,2)")
    )
    best = {r["id"]: r["category"] for r in classify.classify_best_match(bank, rule_df).collect()}
    assert best == {
        1: "Alarme",
        2: "Unclassified",
        3: "Internet",
        4: "Água2",
        5: "Barra",
        6: "Unclassified",
        7: "Unclassified",
    }
    every = classify.classify_all_matches(bank, rule_df)
    assert sorted(r["rule_id"] for r in every.filter("id = 4").collect()) == [3, 4]
    empty = spark.createDataFrame([], "transaction_id long, category string, classified_at timestamp")
    first = {r["transaction_id"]: r["category"] for r in classify.classify_first_match(bank, rule_df, empty).collect()}
    # Literal test: '%' is an ordinary character, accents count, a null category is still stored.
    assert first == {3: "Internet", 4: "Água", 5: "Barra", 6: None}


def test_rule_changes_fold(spark):
    base = spark.createDataFrame(
        [(1, "A", "x", None), (2, "B", "y", 3), (5, "C", "z", None)],
        "id long, description_pattern string, category string, priority int",
    )
    changes = spark.createDataFrame(
        [
            (1, "add", None, "D", "w"),
            (2, "delete", 6, None, None),
            (3, "add", None, "E", "v"),
            (4, "edit", 2, "B2", "y2"),
            (5, "edit", 99, "Q", "q"),
            (6, "delete", 7, None, None),
            (7, "add", None, "F", "u"),
        ],
        "change_id long, action string, rule_id long, description_pattern string, category string",
    )
    got = {r["id"]: (r["description_pattern"], r["category"], r["priority"]) for r in rules.apply_rule_changes(base, changes).collect()}
    assert got == {1: ("A", "x", None), 2: ("B2", "y2", 3), 5: ("C", "z", None), 6: ("E", "v", None), 7: ("F", "u", None)}


def test_seeding_is_an_idempotent_upsert(spark):
    base = spark.createDataFrame(
        [(3, "VIGIA", "Old", 2), (7, "PAG", "Fornecedores", None)],
        "id long, description_pattern string, category string, priority int",
    )
    defaults = [("PADARIA", "Compras"), ("VIGIA", "Alarme"), ("VIGIA", "Alarme2"), ("NORTEVOLT", "Energia"), ("PADARIA", "Pão")]
    once = rules.seed_rules(spark, base, defaults)
    got = {r["id"]: (r["description_pattern"], r["category"], r["priority"]) for r in once.collect()}
    assert got == {
        3: ("VIGIA", "Alarme2", 2),
        7: ("PAG", "Fornecedores", None),
        8: ("PADARIA", "Pão", None),
        9: ("NORTEVOLT", "Energia", None),
    }
    twice = rules.seed_rules(spark, once, defaults)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_empty_range_has_no_days(shop):
    sales, bank, terminal, _, _ = shop
    assert ledger.sales_vs_deposits(sales, bank, terminal, d(2025, 12, 5), d(2025, 12, 1)).count() == 0
    assert ledger.cumulative_difference(sales, bank, d(2025, 12, 5), d(2025, 12, 1)).count() == 0
    one = ledger.sales_vs_deposits(sales, bank, terminal, d(2025, 12, 2), d(2025, 12, 2)).collect()
    assert len(one) == 1 and one[0]["deposit_note"] == "Inclui dinheiro desde depósito anterior (2025-11-28)"


def test_cash_on_hand(shop):
    sales, bank, _, _, _ = shop
    got = {r["date"]: r["cash_on_hand"] for r in ledger.cash_on_hand(sales, bank, d(2025, 12, 1), d(2025, 12, 5)).collect()}
    # Opening 150 since the 28th; the deposit on the 2nd takes everything before the 2nd.
    assert got == {
        d(2025, 12, 1): D("230.00"),
        d(2025, 12, 2): D("60.00"),
        d(2025, 12, 3): D("60.00"),
        d(2025, 12, 4): D("130.00"),
        d(2025, 12, 5): D("0.00"),
    }


def test_deposit_gaps(shop):
    _, bank, _, _, _ = shop
    g = ledger.deposit_gaps(bank, d(2025, 12, 31)).first()
    assert (g["last_deposit_date"], g["days_since_last_deposit"], g["longest_gap_days"]) == (d(2025, 12, 5), 26, 4)


def test_rule_coverage(shop):
    _, bank, _, _, rule_df = shop
    got = {r["id"]: (r["debits"], r["total"]) for r in classify.rule_coverage(bank, rule_df).collect()}
    assert len(got) == 7
    assert got[1] == (1, D("50.00")) and got[4] == (1, D("100.00")) and got[5] == (1, D("30.00"))
    assert got[6] == (0, D("0.00")) and got[3] == (0, D("0.00"))
