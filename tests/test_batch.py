"""The nightly batch writes what the reports compute over its merged tables."""

import os

from compare import diff, spark_rows
from pyspark.sql import functions as F

from shopledger.operators import classify, matching
from shopledger.plans import imports, jobs
from shopledger.sources.tables import read_table


def test_batch_outputs(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch_dir, "batch")
    listed = {r["name"]: r for r in jobs.run_batch_reports(spark, root, out).collect()}
    assert len(listed) == 10 and all(r["rows"] > 0 for r in listed.values())

    tables = os.path.join(out, "tables")
    sales, bank = read_table(spark, tables, "till_sales"), read_table(spark, tables, "bank_movements")
    want_sales, _ = imports.merge_sales(
        read_table(spark, root, "till_sales"), read_table(spark, root, "report_pages"), read_table(spark, root, "workbook_rows")
    )
    assert diff(spark_rows(sales), spark_rows(want_sales)) is None

    terminal = read_table(spark, tables, "terminal_movements")
    want_terminal, _ = imports.merge_terminal_files(
        read_table(spark, root, "terminal_movements"), read_table(spark, root, "terminal_files")
    )
    assert diff(spark_rows(terminal), spark_rows(want_terminal)) is None

    written = spark.read.parquet(listed["unmatched_sales"]["path"])
    assert diff(spark_rows(written), spark_rows(matching.unmatched_sales(sales, bank))) is None

    stored = read_table(spark, tables, "rule_assignments")
    before = read_table(spark, root, "rule_assignments")
    added = stored.count() - before.count()
    seeded_rules = read_table(spark, tables, "expense_rules")
    assert added == classify.classify_first_match(bank, seeded_rules, before).count() > 0
    new_ids = stored.join(before.select("transaction_id").distinct(), "transaction_id", "left_anti")
    assert new_ids.groupBy("transaction_id").count().filter(F.col("count") > 1).count() == 0


def test_rule_change_job_writes_the_folded_rules(spark, data_dir, scratch_dir):
    from shopledger.operators import rules

    root = os.path.join(data_dir, "sf0.01")
    out = os.path.join(scratch_dir, "rules")
    listed = jobs.write_rule_changes(spark, root, out).first()
    written = spark.read.parquet(listed["path"])
    want = rules.apply_rule_changes(read_table(spark, root, "expense_rules"), read_table(spark, root, "rule_changes"))
    assert diff(spark_rows(written), spark_rows(want)) is None


def test_exported_report_round_trips(spark, data_dir):
    from shopledger.plans import reports

    root = os.path.join(data_dir, "sf0.01")
    listed = {r["format"]: r for r in jobs.export_report(spark, root).collect()}
    want = reports.monthly_reconciliation(spark, root)
    schema = want.schema
    for fmt in ("parquet", "csv", "json"):
        reader = spark.read.schema(schema)
        got = reader.option("header", True).csv(listed[fmt]["path"]) if fmt == "csv" else reader.format(fmt).load(listed[fmt]["path"])
        assert listed[fmt]["rows"] == want.count()
        assert diff(spark_rows(got), spark_rows(want)) is None, fmt


def test_opening_tables_creates_missing_ones_and_keeps_existing(spark, scratch_dir):
    from shopledger.sources.tables import LEDGER_TABLES, SCHEMAS, open_ledger_tables, table_path, write_table

    ledger = os.path.join(scratch_dir, "ledger")
    # Made-up existing rule table that must survive opening.
    existing = spark.createDataFrame([(1, "PAG", "Fornecedores", None)], SCHEMAS["expense_rules"])
    write_table(existing, table_path(ledger, "expense_rules"))
    tables = open_ledger_tables(spark, ledger)
    assert set(tables) == set(LEDGER_TABLES)
    assert tables["expense_rules"].count() == 1
    assert tables["bank_movements"].count() == 0 and tables["bank_movements"].schema == SCHEMAS["bank_movements"]
    again = open_ledger_tables(spark, ledger)
    assert again["expense_rules"].collect() == existing.collect()
