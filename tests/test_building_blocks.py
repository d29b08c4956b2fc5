"""Smaller operators on rows built here, odd ones included (nulls, ties, same-day events)."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.functions.dates import bucket_periods, filter_month_range, filter_relative_period
from shopledger.operators import expenses, ledger
from shopledger.sources import landing

d = dt.date


def test_previous_deposit_is_strictly_earlier(spark):
    anchors = spark.createDataFrame(
        [(1, 1, d(2025, 1, 5)), (2, 1, d(2025, 1, 10)), (3, 1, d(2025, 1, 1)), (4, 2, d(2025, 1, 10))],
        "ref long, account_id long, date date",
    )
    deposits = spark.createDataFrame(
        [(1, d(2025, 1, 5)), (1, d(2025, 1, 3)), (1, d(2025, 1, 3)), (2, d(2025, 1, 11))],
        "account_id long, deposit_date date",
    )
    got = {r["ref"]: r["previous_deposit_date"] for r in ledger.previous_deposit(anchors, deposits).collect()}
    assert got == {1: d(2025, 1, 3), 2: d(2025, 1, 5), 3: None, 4: None}


def test_credit_channel_flags(spark):
    # Made-up bank descriptions.
    bank = spark.createDataFrame(
        [(1, "0031 POS VENDAS"), (2, " deposito "), (3, "DEPOSITO NUMERARIO"), (4, "POS VENDAS DEPOSITO"), (5, None)],
        "id long, description string",
    )
    got = {r["id"]: (r["is_pos"], r["is_deposit"], r["is_exact_deposit"]) for r in ledger.tag_credit_channel(bank).collect()}
    assert got == {
        1: (True, False, False),
        2: (False, False, True),
        3: (False, True, False),
        4: (True, True, False),
        5: (False, False, False),
    }


def test_period_buckets_and_filters(spark):
    df = spark.createDataFrame([(d(2025, 12, 7),), (d(2025, 11, 30),), (None,)], "d date")
    rows = bucket_periods(df, "d", "weekly").filter(F.col("d").isNotNull()).orderBy("d").collect()
    assert [(r["period"], r["month_label"], r["day_name"]) for r in rows] == [
        (d(2025, 11, 24), "2025-11", "Sun"),
        (d(2025, 12, 1), "2025-12", "Sun"),
    ]
    assert filter_month_range(df, "d", "2025-12", "2025-12").count() == 1
    assert filter_relative_period(df, "d", "ledger", d(2025, 12, 9)).count() == 1
    assert filter_relative_period(df, "d", "ledger", d(2025, 12, 8)).count() == 2


def test_serialized_rows_and_bands(spark):
    df = spark.createDataFrame([(1, Decimal("1234.5"), 50.0), (2, Decimal("-3.25"), 24.9)], "id long, total decimal(12,2), pct double")
    out = [json.loads(r["json"]) for r in expenses.serialize_report(df, money_cols=("total",)).orderBy("json").collect()]
    assert out[0]["total_display"] == "1,234.50" and out[1]["total_display"] == "-3.25"
    bands = [r[0] for r in df.select(expenses.band_category_share(F.col("pct"))).orderBy("id").collect()]
    assert bands == ["high", "low"]


def test_decoded_lines_and_sign_inference(spark):
    # Made-up statement: the second line is unsigned but the balance fell by its amount.
    text = "Data mov.;Data-valor;Descrição;Montante;Saldo\r\n01-12-2025;01-12-2025;A;10,00;110,00\r\n02-12-2025;02-12-2025;B;30,00;80,00\r\n"
    files = spark.createDataFrame([("/x.csv", bytearray(text.encode("cp1252")))], "path string, content binary")
    lines = landing.decode_legacy_lines(files).collect()
    assert [r["line_no"] for r in lines] == [1, 2, 3, 4] and lines[0]["line"].startswith("Data mov.;Data-valor;Descrição")
    rows = spark.createDataFrame(
        [("/x", 2, Decimal("10.00"), Decimal("110.00")), ("/x", 3, Decimal("30.00"), Decimal("80.00")), ("/x", 4, Decimal("5.00"), None)],
        "path string, line_no int, amount decimal(12,2), balance decimal(12,2)",
    )
    signed = landing.derive_transaction_type(landing.infer_amount_sign(rows)).orderBy("line_no").collect()
    assert [(r["amount"], r["transaction_type"]) for r in signed] == [
        (Decimal("10.00"), "credit"),
        (Decimal("-30.00"), "debit"),
        (Decimal("5.00"), "credit"),
    ]


def test_terminal_fee_rate(spark):
    # Made-up terminal rows: two days of one terminal, a null fee, and a zero-gross month.
    rows = spark.createDataFrame(
        [
            (1, "31", d(2025, 1, 2), Decimal("100.00"), Decimal("1.00")),
            (1, "31", d(2025, 1, 3), Decimal("300.00"), None),
            (1, "31", d(2025, 2, 1), Decimal("0.00"), Decimal("0.00")),
        ],
        "account_id long, tpa_number string, data date, montante decimal(12,2), tsc decimal(12,2)",
    )
    got = {r["month"]: (r["gross"], r["fees"], r["fee_rate"]) for r in ledger.terminal_fee_rate(rows).collect()}
    assert got == {"2025-01": (Decimal("400.00"), Decimal("1.00"), 0.0025), "2025-02": (Decimal("0.00"), Decimal("0.00"), 0.0)}
