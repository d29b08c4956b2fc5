"""Rule-change log against a plain fold; reclassification against SQL; sales import merging."""

import datetime as dt
import os
import random
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from compare import diff, spark_rows

from shopledger.operators import rules
from shopledger.plans import imports, reports
from shopledger.plans.reference_sql import reference_sql
from shopledger.sources.tables import read_table


def fold_changes(rule_rows, change_rows):
    current = {int(r["id"]): dict(r) for r in rule_rows}
    for ch in sorted(change_rows, key=lambda c: c["change_id"]):
        rid = None if pd.isna(ch["rule_id"]) else int(ch["rule_id"])
        if ch["action"] == "add":
            new_id = max(current, default=0) + 1
            current[new_id] = dict(
                id=new_id, description_pattern=ch["description_pattern"], category=ch["category"], priority=None
            )
        elif ch["action"] == "edit" and rid in current:
            current[rid].update(description_pattern=ch["description_pattern"], category=ch["category"])
        elif ch["action"] == "delete":
            current.pop(rid, None)
    out = []
    for r in current.values():
        p = r["priority"]
        out.append(dict(r, priority=None if p is None or pd.isna(p) else int(p)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rule_changes_equal_a_plain_fold(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    r = pd.read_parquet(os.path.join(root, "expense_rules.parquet")).to_dict("records")
    c = pd.read_parquet(os.path.join(root, "rule_changes.parquet")).to_dict("records")
    expected = fold_changes(r, c)
    got = rules.apply_rule_changes(read_table(spark, root, "expense_rules"), read_table(spark, root, "rule_changes"))
    assert diff(spark_rows(got), (got.columns, expected)) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reclassification_equals_best_match_sql_on_both_rule_lists(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    r = pd.read_parquet(os.path.join(root, "expense_rules.parquet"))
    c = pd.read_parquet(os.path.join(root, "rule_changes.parquet")).to_dict("records")
    after = pd.DataFrame(fold_changes(r.to_dict("records"), c), columns=list(r.columns))
    con = duckdb.connect()
    for name in ("bank_movements", "rule_assignments"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    best = reference_sql("classify_best_match")
    con.register("rules_before", r)
    con.register("rules_after", after.astype({"priority": "Int32"}))
    results = {}
    for tag, view in (("before", "rules_before"), ("after", "rules_after")):
        con.execute(f"CREATE OR REPLACE VIEW expense_rules AS SELECT * FROM {view}")
        results[tag] = {row[0]: row[-1] for row in con.execute(best).fetchall()}
    expected = [
        dict(id=i, category_before=results["before"][i], category_after=results["after"][i],
             changed=results["before"][i] != results["after"][i])
        for i in results["before"]
    ]
    got = reports.reclassify_after_rule_changes(spark, root).drop("account_id")
    assert diff(spark_rows(got), (got.columns, expected)) is None


def test_sales_imports_replace_amounts_in_arrival_order(spark):
    from pyspark.sql import functions as F

    # Made-up till rows, report pages and workbook cells.
    log = spark.createDataFrame(
        [(1, 10, 5, dt.date(2025, 3, 1), "Dinheiro", Decimal("100.00"), None, "old.pdf", dt.datetime(2025, 3, 2))],
        "id long, account_id long, shop_id long, sale_date date, payment_method string, amount decimal(12,2), "
        "description string, source_file string, loaded_at timestamp",
    )
    pages = spark.createDataFrame(
        [
            (1, "/landing/sales/5/Vendas_marco.pdf", 5, 10, 1, "1 01-03-2025 dinheiro 120,00€\n2 02-03-2025 MB WAY 7,50€", dt.datetime(2025, 3, 5)),
            (2, "/landing/sales/5/Vendas_vazio.pdf", 5, 10, 1, "Total 0,00€", dt.datetime(2025, 3, 6)),
        ],
        "page_id long, path string, shop_id long, account_id long, page_no int, text string, received_at timestamp",
    )
    book = spark.createDataFrame(
        [
            (1, "/landing/sales/5/Vendas_marco.xlsx", 5, 10, 1, 1, "N", "Data", None, "Pagamento", "Valor", None, dt.datetime(2025, 3, 7)),
            (2, "/landing/sales/5/Vendas_marco.xlsx", 5, 10, 1, 2, "1", "01-03-2025", None, " Dinheiro ", None, 130.0, dt.datetime(2025, 3, 7)),
        ],
        "row_id long, path string, shop_id long, account_id long, sheet_no int, row_no int, cell_a string, date_text string, "
        "date_value date, method string, amount_text string, amount_number double, received_at timestamp",
    )
    merged, report = imports.merge_sales(log, pages, book)
    got = {(r["sale_date"], r["payment_method"]): (r["amount"], r["id"], r["source_file"]) for r in merged.collect()}
    # The first load keeps its id, spelling and file; the last load (the workbook) sets the amount.
    assert got[(dt.date(2025, 3, 1), "Dinheiro")] == (Decimal("130.00"), 1, "old.pdf")
    assert got[(dt.date(2025, 3, 2), "MB WAY")][0] == Decimal("7.50")
    assert got[(dt.date(2025, 3, 2), "MB WAY")][1] > 1
    status = {r["path"].rsplit("/", 1)[-1]: (r["status"], r["message"]) for r in report.collect()}
    assert status["Vendas_vazio.pdf"] == ("error", "No valid sales rows")
    assert status["Vendas_marco.pdf"] == ("ok", "2 rows imported")

    # A report that arrives after the workbook wins over it.
    late = pages.withColumn("received_at", F.lit(dt.datetime(2025, 3, 9)))
    merged, _ = imports.merge_sales(log, late, book)
    assert [r["amount"] for r in merged.filter("id = 1").collect()] == [Decimal("120.00")]


def test_rank_in_order_is_dense_and_ordered(spark):
    from pyspark.sql import functions as F

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = imports.rank_in_order(df, ["k"]).orderBy("k").collect()
    assert [r["rank"] for r in got] == list(range(1, 5001))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_imported_ids_rise_in_arrival_order(spark, data_dir, scale):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from shopledger.sources import landing

    root = os.path.join(data_dir, scale)
    bank_log = read_table(spark, root, "bank_movements")
    rows, _ = landing.bank_statement_rows(read_table(spark, root, "statement_files"))
    new = imports._with_new_ids(rows, bank_log, "file_id", "line_no")
    base = bank_log.agg(F.max("id")).first()[0]
    w = Window.orderBy("received_at", "file_id", "line_no")
    check = new.withColumn("prev", F.lag("id").over(w))
    assert check.filter(F.col("id") <= base).count() == 0
    assert check.filter(F.col("prev") >= F.col("id")).count() == 0
    assert new.select("id").distinct().count() == new.count()


def assert_applied_like_a_plain_fold(spark, base, log):
    rule_columns = "id bigint, description_pattern string, category string, priority int"
    log_columns = "change_id bigint, action string, rule_id bigint, description_pattern string, category string"
    names = [[c.split()[0] for c in columns.split(", ")] for columns in (rule_columns, log_columns)]
    got = rules.apply_rule_changes(spark.createDataFrame(base, rule_columns), spark.createDataFrame(log, log_columns))
    want = fold_changes([dict(zip(names[0], r)) for r in base], [dict(zip(names[1], c)) for c in log])
    assert sorted(map(tuple, got.collect())) == sorted(tuple(r.values()) for r in want)


@pytest.mark.parametrize("size", [0, 1, 3, 6])
def test_random_rule_changes_equal_a_plain_fold(spark, size):
    r = random.Random(size)
    base = [(i + 1, f"p{i}", "c", i) for i in range(size)]
    actions = ["add", "edit", "delete", "delete"]
    log = [(n, r.choice(actions), r.randint(1, 8), r.choice([None, f"n{n}"]), f"c{n}") for n in range(60)]
    assert_applied_like_a_plain_fold(spark, base, log)


def test_long_rule_lists_and_logs_equal_a_plain_fold(spark):
    base = [(i, f"p{i}", "c", 1) for i in range(1, 60_001)]
    log = [(n, "edit", n, f"n{n}", "d") for n in range(50_000)]
    log += [(50_000 + n, "delete", 60_000 - n, None, None) for n in range(100)]
    log += [(60_000 + n, "add", None, f"a{n}", "d") for n in range(5)]
    assert_applied_like_a_plain_fold(spark, base, log)
