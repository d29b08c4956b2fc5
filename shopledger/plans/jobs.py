"""Jobs that write: table creation, report export, the nightly batch and continuous file ingest.

Output goes under a job folder inside the session's shared scratch location:
``spark.checkpoint.dir`` when the cluster names one, else the SQL warehouse
folder. Each run takes a fresh sub-folder, so reruns never overwrite each other.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.functions.dates import filter_month_range
from shopledger.operators import classify, expenses, matching, rules
from shopledger.plans import imports, reports
from shopledger.sources.tables import (
    LEDGER_TABLES,
    export_report as write_report,
    materialize,
    open_ledger_tables as open_tables,
    read_table,
    table_path,
    write_table,
)
from shopledger.streaming.arrivals import IngestLayout, current_bank_after_ingest, start_ingest
from shopledger.streaming.classify_stream import start_classification, stored_categories

_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared scratch location."""
    base = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{base.rstrip('/')}/shopledger/{job}/{uuid.uuid4().hex}"


def _outputs(spark: SparkSession, written: list[tuple[str, str, str]]) -> DataFrame:
    """Read back what a job wrote: one row per output with its row count."""
    frames = []
    for name, path, fmt in written:
        df = spark.read.format(fmt).option("header", True).load(path) if fmt == "csv" else spark.read.format(fmt).load(path)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("name"), F.lit(path).alias("path"), F.lit(fmt).alias("format"), "rows"
            )
        )
    out = spark.createDataFrame([], _OUTPUT_SCHEMA)
    for f in frames:
        out = out.unionByName(f)
    return out


def open_ledger_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create a ledger folder's typed tables (empty when absent) and report their sizes.

    A fresh ledger folder is opened, its tables created empty, then the given
    tables are appended so the folder can be read and merged like any other.
    """
    ledger = job_folder(spark, "ledger")
    tables = open_tables(spark, ledger)
    _run_together(
        *[
            lambda name=name: read_table(spark, root, name).write.mode("append").parquet(table_path(ledger, name))
            for name in LEDGER_TABLES
        ]
    )
    written = [(name, table_path(ledger, name), "parquet") for name in tables]
    return _outputs(spark, written)


def export_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly reconciliation as Parquet, CSV and JSON lines, and list the outputs.

    The report is computed once: the Parquet copy is written first and the
    other formats are written from it.
    """
    out = job_folder(spark, "export")
    first = f"{out}/monthly_reconciliation.parquet"
    write_report(reports.monthly_reconciliation(spark, root), first, "parquet")
    written = [("monthly_reconciliation", first, "parquet")]
    copy = spark.read.parquet(first)
    others = [("monthly_reconciliation", f"{out}/monthly_reconciliation.{fmt}", fmt) for fmt in ("csv", "json")]
    _run_together(*[lambda path=path, fmt=fmt: write_report(copy, path, fmt) for _, path, fmt in others])
    return _outputs(spark, written + others)


def run_batch_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nightly batch: tables, default rules, imports, classification, then reports and chart data.

    Steps, each materialised once and read back by the next, so later steps
    start from written tables instead of recomputing the whole lineage:

    1. create the ledger tables in a fresh folder, starting with the seeded rules;
    2. import sales reports and workbooks, bank statements and terminal exports,
       merging them into the current sales, bank and terminal tables, and write
       the per-file results;
    3. classify pending debits with the first matching rule and append them to
       the stored categories;
    4. write five reports (category summary, monthly reconciliation, unmatched
       sales, unmatched credits, duplicate credits) and five chart datasets
       (daily reconciliation, top categories, monthly debits, category by
       month, debits against credits).
    """
    out = out or job_folder(spark, "batch")
    ledger = f"{out}/tables"

    seeded = rules.seed_rules(spark, read_table(spark, root, "expense_rules"), reports.DEFAULT_RULES)
    sales, sales_report = imports.merge_sales(
        read_table(spark, root, "till_sales"), read_table(spark, root, "report_pages"), read_table(spark, root, "workbook_rows")
    )
    bank, bank_report = imports.merge_bank_statements(
        read_table(spark, root, "bank_movements"), read_table(spark, root, "statement_files")
    )
    terminal, terminal_report = imports.merge_terminal_files(
        read_table(spark, root, "terminal_movements"), read_table(spark, root, "terminal_files")
    )
    # Independent writes run as concurrent jobs and share the executors.
    _run_together(
        lambda: write_table(seeded, table_path(ledger, "expense_rules")),
        lambda: write_table(sales, table_path(ledger, "till_sales"), cluster_by=("account_id", "sale_date")),
        lambda: write_table(bank, table_path(ledger, "bank_movements"), cluster_by=("account_id", "transaction_date")),
        lambda: write_table(terminal, table_path(ledger, "terminal_movements"), cluster_by=("account_id", "data")),
        lambda: write_table(
            sales_report.unionByName(bank_report).unionByName(terminal_report), f"{out}/import_report.parquet"
        ),
    )
    rule_list = read_table(spark, ledger, "expense_rules")
    sales = read_table(spark, ledger, "till_sales")
    bank = read_table(spark, ledger, "bank_movements")

    stored = read_table(spark, root, "rule_assignments")
    new = classify.classify_first_match(bank, rule_list, stored).select(
        "transaction_id", "category", F.current_timestamp().alias("classified_at")
    )
    write_table(stored.unionByName(new), table_path(ledger, "rule_assignments"))
    assignments = read_table(spark, ledger, "rule_assignments")

    # Kept, as three outputs add up stored categories; sums of months give the same totals as single debits.
    classified = materialize(expenses.monthly_category_sums(classify.classified_debits(assignments, bank)))
    summary = expenses.debit_summary_by_category(classified)
    pivot = expenses.debit_credit_pivot(bank)
    outputs = {
        "debit_summary_by_category": summary,
        "monthly_reconciliation": matching.monthly_reconciliation(sales, bank),
        "unmatched_sales": matching.unmatched_sales(sales, bank),
        "unmatched_credits": matching.unmatched_credits(sales, bank),
        "duplicate_credits": matching.duplicate_credits(bank),
        "daily_reconciliation": matching.daily_reconciliation(sales, bank),
        "top_debit_categories": expenses.top_debit_categories(summary, reports.TOP_K),
        "monthly_debits": expenses.monthly_debits(bank),
        "category_month_pivot": expenses.category_month_pivot(classified),
        "rolling_debit_credit": expenses.rolling_debit_credit(pivot),
    }
    written = [(name, f"{out}/reports/{name}", "parquet") for name in outputs]
    _run_together(*[lambda df=df, path=path: write_report(df, path, "parquet") for (_, path, _), df in zip(written, outputs.values())])
    return _outputs(spark, written)


def export_period_charts(
    spark: SparkSession, root: str, start_month: str | None = "2023-01", end_month: str | None = "2024-12", out: str | None = None
) -> DataFrame:
    """Write the data of the five charts for a span of months, one dataset each, and return all their points.

    Months are ``yyyy-MM`` and inclusive; without one the span is open on that side. Ranks and moving
    averages see nothing outside the span.
    """
    out = out or job_folder(spark, "charts")
    sales = filter_month_range(reports.current_sales(spark, root), "sale_date", start_month, end_month)
    # Kept, as all charts read it.
    bank = materialize(filter_month_range(reports.current_bank(spark, root), "transaction_date", start_month, end_month))
    classified = classify.classified_debits(read_table(spark, root, "rule_assignments"), bank)
    top = expenses.top_debit_categories(expenses.debit_summary_by_category(classified), reports.TOP_K)
    by_category = expenses.category_month_pivot(classified)
    charts = {
        "daily_reconciliation": _points(
            matching.daily_reconciliation(sales, bank), F.date_format("date", "yyyy-MM-dd"), "sales", "bank", "difference"
        ),
        "debit_categories_top10": _points(top.withColumn("total", F.abs("total")), F.col("category"), "total"),
        "monthly_debits": _points(expenses.monthly_debits(bank), F.col("month"), "total"),
        "stacked_debit_categories": by_category.select(
            "account_id", F.col("month").alias("x"), F.col("category").alias("series"), F.col("total").cast("double").alias("value")
        ),
        "debit_vs_credit_rolling": _points(
            expenses.rolling_debit_credit(expenses.debit_credit_pivot(bank)), F.col("month"), "debit", "credit", "debit_avg", "credit_avg"
        ),
    }
    _run_together(*[lambda name=name, df=df: write_report(df, f"{out}/{name}", "parquet") for name, df in charts.items()])
    written = [spark.read.parquet(f"{out}/{name}").select(F.lit(name).alias("chart"), "*") for name in charts]
    return reduce(DataFrame.unionByName, written)


def _points(rows: DataFrame, x: Column, *series: str) -> DataFrame:
    """One chart point for each row and series; a null value keeps its point."""
    values = rows.select("account_id", x.alias("x"), *(F.col(name).cast("double").alias(name) for name in series))
    return values.unpivot(["account_id", "x"], list(series), "series", "value")


def write_rule_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply the logged rule changes to the rule list and write the resulting rule table."""
    out = out or job_folder(spark, "rules")
    path = table_path(out, "expense_rules")
    write_table(rules.apply_rule_changes(read_table(spark, root, "expense_rules"), read_table(spark, root, "rule_changes")), path)
    return _outputs(spark, [("expense_rules", path, "parquet")])


def quarantine_rejected_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every line that the imports leave out to a quarantine table, and return that table.

    Lines can be corrected there and loaded again; each names its file, line and reason.
    """
    path = f"{out or job_folder(spark, 'quarantine')}/rejected_lines.parquet"
    write_table(imports.rejected_lines(spark, root), path)
    return spark.read.parquet(path)


def _run_together(*steps, workers: int = 4) -> None:
    """Submit independent Spark jobs from a few driver threads; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for future in [pool.submit(step) for step in steps]:
            future.result()


# A table as a file stream reads it: exactly this name, as one file or as a folder of part files.
_EXACT = "{}[.]parquet"


def ingest_arriving_files(spark: SparkSession, root: str, landing_dir: str | None = None, out: str | None = None) -> DataFrame:
    """Stream the landed statement and terminal files of ``landing_dir`` into the bank and terminal tables.

    Runs the file streams until every landed file is processed and returns the
    resulting current bank table. A later run with the same job folder ``out`` resumes where the
    last one stopped and imports nothing twice; without one a fresh folder is taken.
    """
    layout = IngestLayout(out or job_folder(spark, "ingest"))
    names = {"statement_glob": _EXACT.format("statement_files"), "terminal_glob": _EXACT.format("terminal_files")}
    for q in start_ingest(spark, landing_dir or root, layout, **names):
        q.awaitTermination()
    return current_bank_after_ingest(spark, read_table(spark, root, "bank_movements"), layout)


def stream_classify_debits(spark: SparkSession, root: str, bank_dir: str | None = None, out: str | None = None) -> DataFrame:
    """Classify debits continuously as bank rows arrive; returns the categories the stream stored.

    The bank table of ``bank_dir`` (default: that of ``root``) is read
    as a stream until everything landed is processed. Categories already stored
    in ``rule_assignments`` count as stored. A later run with the same job folder ``out`` resumes
    where the last one stopped.
    """
    out = out or job_folder(spark, "classify")
    query = start_classification(
        spark,
        bank_dir or root,
        read_table(spark, root, "expense_rules"),
        read_table(spark, root, "rule_assignments"),
        f"{out}/stored",
        f"{out}/checkpoint",
        glob=_EXACT.format("bank_movements"),
    )
    query.awaitTermination()
    return stored_categories(spark, f"{out}/stored")
