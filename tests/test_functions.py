"""Column-cleaning functions on hand-picked values, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopledger.functions.amounts import lenient_amount, pt_amount, tab_amount
from shopledger.functions.dates import day_first_date, period_start, relative_start, workbook_date
from shopledger.functions.text import (
    clean_terminal_id,
    decode_cp1252,
    fold_key,
    normalize_label,
    repair_terminal_line,
    split_lines,
)

D = Decimal

AMOUNTS = [
    # text, lenient (statements, terminals), Portuguese (till reports)
    ("1.736,10", D("1736.10"), D("1736.10")),
    ("-1.736,10", D("-1736.10"), D("-1736.10")),
    ("123 45", D("123.45"), D("12345.00")),
    ("123 4", D("123.40"), D("1234.00")),
    ("-123 45", None, D("-12345.00")),
    ("1.750 43", None, D("175043.00")),
    ("1.736", D("1.74"), D("1736.00")),
    ("1.234.567", D("1234.57"), D("1234567.00")),
    ("542,420€", None, D("542.42")),
    ("1 234,50", None, D("1234.50")),
    ('771",15', None, None),
    ("abc", None, None),
    ("", None, None),
    (None, None, None),
    ("  12,5 ", D("12.50"), D("12.50")),
]


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,lenient,pt", AMOUNTS)
def test_amount_dialects(spark, text, lenient, pt):
    assert _one(spark, lenient_amount, text) == lenient
    assert _one(spark, pt_amount, text) == pt


def test_tab_decimal_amounts(spark):
    assert _one(spark, tab_amount, "1.245\t52") == D("1245.52")
    assert _one(spark, tab_amount, "151\t92") == D("151.92")
    assert _one(spark, tab_amount, "x") is None


def test_repaired_terminal_lines(spark):
    line = '01-12-2025;=""0000992577"";1;12;771",15;C;3",86;767",29'
    assert _one(spark, repair_terminal_line, line) == "01-12-2025;992577;1;12;771.15;C;3.86;767.29"
    assert _one(spark, repair_terminal_line, '03-12-2025;="0000992577";3;7;1.750 43;C;8 75') == (
        "03-12-2025;992577;3;7;1.750 43;C;8 75"
    )


def test_labels_and_terminal_ids(spark):
    assert _one(spark, normalize_label, "Mont. Líquido") == "montliquido"
    assert _one(spark, normalize_label, "D/C") == "dc"
    assert _one(spark, normalize_label, "a_b") == "a_b"
    assert _one(spark, clean_terminal_id, '="0000992577"') == "0000992577"
    assert _one(spark, clean_terminal_id, "n/a") is None


def test_folding_covers_decomposed_accents(spark):
    decomposed = "Cartao Débito"
    assert _one(spark, fold_key, " Cartão Débito ") == "cartao debito"
    assert _one(spark, fold_key, decomposed) == "cartao debito"
    assert _one(spark, fold_key, "CARTÃO DÉBITO") == "cartao debito"


def test_dates(spark):
    assert _one(spark, day_first_date, "01-12-2025") == dt.date(2025, 12, 1)
    assert _one(spark, day_first_date, "31-02-2025") is None
    assert _one(spark, day_first_date, "1-12-2025") is None
    assert _one(spark, day_first_date, "2025-12-01") is None
    assert _one(spark, workbook_date, "2025-12-01 00:00:00") == dt.date(2025, 12, 1)
    assert _one(spark, workbook_date, "01-12-2025") == dt.date(2025, 12, 1)
    sunday = spark.createDataFrame([(dt.date(2025, 12, 7),)], "d date")
    assert sunday.select(period_start(F.col("d"), "weekly")).first()[0] == dt.date(2025, 12, 1)


def test_relative_periods():
    assert relative_start("ledger", dt.date(2025, 12, 8)) == dt.date(2025, 11, 1)
    assert relative_start("ledger", dt.date(2025, 12, 9)) == dt.date(2025, 12, 1)
    assert relative_start("3m", dt.date(2025, 5, 31)) == dt.date(2025, 2, 28)
    assert relative_start("last_month", dt.date(2025, 1, 15)) == dt.date(2024, 12, 1)


def test_cp1252_decoding_and_lines(spark):
    # Made-up statement bytes: accented header, a NUL byte, a form feed and an undefined byte.
    raw = "Descrição;x\r\nlinha\x0cfim\n".encode("cp1252").replace(b"x", b"\x00x\x81")
    df = spark.createDataFrame([(bytearray(raw),)], "c binary")
    lines = df.select(split_lines(decode_cp1252(F.col("c")))).first()[0]
    assert lines == ["Descrição;x�", "linha", "fim", ""]
