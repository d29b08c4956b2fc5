"""Import jobs: landed files to typed rows, per-file results, and merged ledger tables.

``(spark, root)`` jobs read the landing tables of ``root``. The ``merge_*``
functions turn imported rows into ledger rows (new ids above every existing id,
rising in arrival order) and fold them into the current tables with the upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger.operators import books, upserts
from shopledger.sources import landing
from shopledger.sources.tables import materialize, read_table

# Line numbers stay below this, so file rank * LINE_SLOTS + line number is unique and ordered.
LINE_SLOTS = 1 << 32

BANK_IMPORT_COLUMNS = [
    "path",
    "line_no",
    "account_id",
    "movement_date",
    "transaction_date",
    "description",
    "amount",
    "transaction_type",
]
TERMINAL_IMPORT_COLUMNS = ["path", "line_no", "account_id", "data", "tpa_number", "montante", "dc", "tsc", "montante_liquido"]


def scan_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with its importer kind and the lenient and strict name checks."""
    return landing.scan_source_files(
        read_table(spark, root, "statement_files"),
        read_table(spark, root, "terminal_files"),
        read_table(spark, root, "report_pages"),
        read_table(spark, root, "workbook_rows"),
    )


def import_bank_statements(spark: SparkSession, root: str) -> DataFrame:
    """Typed, signed bank rows of every selected statement file (before any merge)."""
    rows, _ = landing.bank_statement_rows(read_table(spark, root, "statement_files"))
    return rows.select(*BANK_IMPORT_COLUMNS)


def import_terminal_exports(spark: SparkSession, root: str) -> DataFrame:
    """Typed terminal rows of every header-based terminal export (before any merge)."""
    rows, _ = landing.terminal_export_rows(read_table(spark, root, "terminal_files"))
    return rows.select(*TERMINAL_IMPORT_COLUMNS)


def import_terminal_positional(spark: SparkSession, root: str) -> DataFrame:
    """Typed terminal rows of the positional dialect, every line of every valid file."""
    rows, _ = landing.terminal_positional_rows(read_table(spark, root, "terminal_files"))
    return rows.select(*TERMINAL_IMPORT_COLUMNS)


def import_sales_reports(spark: SparkSession, root: str) -> DataFrame:
    """Till totals read from the page text of sales reports."""
    rows, _ = landing.sales_report_rows(read_table(spark, root, "report_pages"))
    return rows.select("path", "page_no", "line_no", "shop_id", "account_id", "sale_date", "payment_method", "amount")


def import_sales_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Till totals read from the first sheet of sales workbooks."""
    rows, _ = landing.sales_workbook_rows(read_table(spark, root, "workbook_rows"))
    return rows.select("path", "row_no", "shop_id", "account_id", "sale_date", "payment_method", "amount")


def import_file_report(spark: SparkSession, root: str) -> DataFrame:
    """One result per selected bank statement and header-based terminal export."""
    bank = landing.parse_bank_lines(read_table(spark, root, "statement_files"))
    tpa = landing.parse_terminal_lines(read_table(spark, root, "terminal_files"))
    return landing.bank_report(bank).unionByName(landing.terminal_report(tpa))


def import_sales_file_report(spark: SparkSession, root: str) -> DataFrame:
    """One import result per selected sales report and workbook: rows read and their sale dates."""
    _, pdf = landing.sales_report_rows(read_table(spark, root, "report_pages"))
    _, xls = landing.sales_workbook_rows(read_table(spark, root, "workbook_rows"))
    return pdf.unionByName(xls)


def import_terminal_positional_report(spark: SparkSession, root: str) -> DataFrame:
    """One import result per positional terminal file; an error names the first bad line and why."""
    _, report = landing.terminal_positional_rows(read_table(spark, root, "terminal_files"))
    return report


def batch_summary(report: DataFrame) -> DataFrame:
    """Roll per-file results up per kind; rows and dates count ``ok`` files only."""
    ok = F.col("status") == "ok"
    return report.groupBy("kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("files_total"),
        F.count_if(ok).cast("bigint").alias("files_ok"),
        F.count_if(~ok).cast("bigint").alias("files_error"),
        F.coalesce(F.sum(F.when(ok, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_total"),
        F.min(F.when(ok, F.col("min_date"))).alias("min_date"),
        F.max(F.when(ok, F.col("max_date"))).alias("max_date"),
    )


def import_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files, successes, failures, rows and covered dates per importer kind."""
    return batch_summary(import_file_report(spark, root))


def find_missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Days for which no bank statement, terminal export or sales report was imported, so that it can be fetched."""
    terminal_files = read_table(spark, root, "terminal_files")
    bank, _ = landing.bank_statement_rows(read_table(spark, root, "statement_files"))
    exports, _ = landing.terminal_export_rows(terminal_files)
    positional, _ = landing.terminal_positional_rows(terminal_files)
    reports, _ = landing.sales_report_rows(read_table(spark, root, "report_pages"))
    workbooks, _ = landing.sales_workbook_rows(read_table(spark, root, "workbook_rows"))
    terminal_day, sale_day = ["file_id", "account_id", "tpa_number", "data"], ["path", "account_id", "shop_id", "sale_date"]
    return books.find_missing_files(
        bank,
        exports.select(*terminal_day).unionByName(positional.select(*terminal_day)),
        reports.select(*sale_day).unionByName(workbooks.select(*sale_day)),
    )


def audit_statement_balances(spark: SparkSession, root: str) -> DataFrame:
    """Statement lines that disagree with the statement's own running balance: money lost, repeated or signed wrongly on import."""
    parsed = landing.parse_bank_lines(read_table(spark, root, "statement_files"))
    return books.statement_balance_breaks(landing.bank_rows(parsed, "balance"))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every bank, terminal and workbook line that the imports leave out, with the reason."""
    return landing.rejected_lines(
        landing.parse_bank_lines(read_table(spark, root, "statement_files")),
        landing.parse_terminal_lines(read_table(spark, root, "terminal_files")),
        landing.parse_workbook_rows(read_table(spark, root, "workbook_rows")),
    )


# ------------------------------------------------------------ merging


def rank_in_order(df: DataFrame, keys: list[str]) -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... in ``keys`` order (keys unique), without a single-task sort.

    Rows are range-partitioned on the keys and sorted inside each partition; a
    row's number is its position in its partition plus the row count of the
    partitions before it (a table with one row per partition).
    """
    ordered = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        # The increasing id restarts at part << 33 in every partition; the difference is the position.
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total over them is tiny.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("rank", (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos") + 1).cast("bigint"))
        .drop("_part", "_pos", "_before")
    )


def _with_new_ids(rows: DataFrame, current: DataFrame, file_key: str, sub_order: str) -> DataFrame:
    """Ids above every current id, rising in (received_at, ``file_key``, ``sub_order``) order.

    Files are ranked on the file listing alone (one small row per file); each
    row's id is then ``base + file rank * LINE_SLOTS + line``, with no sort of
    the rows themselves.
    """
    base = upserts.next_id_base(current).select("id_base").scalar()
    files = rank_in_order(rows.select(file_key, "received_at").distinct(), ["received_at", file_key])
    return rows.join(files.withColumnRenamed("rank", "file_rank"), [file_key, "received_at"]).withColumn(
        "id", (base + F.col("file_rank") * F.lit(LINE_SLOTS) + F.col(sub_order)).cast("bigint")
    )


def bank_rows_as_ledger(rows: DataFrame, current_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Imported statement rows as bank table rows (source file, load time, new ids), plus ``keep`` columns."""
    with_ids = _with_new_ids(rows, current_log, "file_id", "line_no")
    return with_ids.select(
        "id",
        "account_id",
        "movement_date",
        "transaction_date",
        "description",
        "amount",
        "transaction_type",
        landing.file_name(F.col("path")).alias("source_file"),
        F.col("received_at").alias("loaded_at"),
        *keep,
    )


def terminal_rows_as_ledger(rows: DataFrame, current_log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Imported terminal rows as terminal table rows, plus ``keep`` columns."""
    with_ids = _with_new_ids(rows, current_log, "file_id", "line_no")
    return with_ids.select(
        "id",
        "account_id",
        "data",
        "tpa_number",
        "montante",
        "dc",
        "tsc",
        "montante_liquido",
        landing.file_name(F.col("path")).alias("source_file"),
        F.col("received_at").alias("loaded_at"),
        *keep,
    )


def sales_rows_as_ledger(report_rows: DataFrame, workbook_rows: DataFrame, current_log: DataFrame) -> DataFrame:
    """Imported till totals as sales table rows, by arrival whatever the kind of file; within a file, page then line (or row) order."""
    fields = ["path", "received_at", "account_id", "shop_id", "sale_date", "payment_method", "amount"]
    page_line = F.col("page_no").cast("bigint") * F.lit(1 << 20) + F.col("line_no")
    rows = report_rows.select(*fields, page_line.alias("_line")).unionByName(
        workbook_rows.select(*fields, F.col("row_no").cast("bigint").alias("_line"))
    )
    with_ids = _with_new_ids(rows, current_log, "path", "_line")
    return with_ids.select(
        "id",
        "account_id",
        "shop_id",
        "sale_date",
        "payment_method",
        "amount",
        F.lit(None).cast("string").alias("description"),
        landing.file_name(F.col("path")).alias("source_file"),
        F.col("received_at").alias("loaded_at"),
    )


def merge_bank_statements(bank_log: DataFrame, statement_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current bank table after importing statements on top of a bank log, and the file report."""
    parsed = materialize(landing.parse_bank_lines(statement_files))
    new = bank_rows_as_ledger(landing.bank_rows(parsed), bank_log)
    return upserts.upsert_bank_movements(bank_log.unionByName(new)), landing.bank_report(parsed)


def merge_terminal_files(terminal_log: DataFrame, terminal_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current terminal table after importing both dialects, and the file report.

    Header-based exports are merged by terminal and day; positional rows are
    appended as they are, without merging.
    """
    parsed = materialize(landing.parse_terminal_lines(terminal_files))
    rows, report = landing.terminal_rows(parsed), landing.terminal_report(parsed)
    pos_rows, pos_report = landing.terminal_positional_rows(terminal_files)
    both = rows.withColumn("_positional", F.lit(False)).unionByName(pos_rows.withColumn("_positional", F.lit(True)))
    new = terminal_rows_as_ledger(both, terminal_log, keep=("_positional",))
    merged = upserts.upsert_terminal_movements(terminal_log.unionByName(new.filter(~F.col("_positional")).drop("_positional")))
    appended = new.filter(F.col("_positional")).drop("_positional")
    return merged.unionByName(appended), report.unionByName(pos_report)


def merge_sales(sales_log: DataFrame, report_pages: DataFrame, workbook_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current sales table after importing reports and workbooks, and the per-file report."""
    pdf_rows, pdf_report = landing.sales_report_rows(report_pages)
    xls_rows, xls_report = landing.sales_workbook_rows(workbook_rows)
    merged = upserts.upsert_till_sales(sales_log.unionByName(sales_rows_as_ledger(pdf_rows, xls_rows, sales_log)))
    return merged, pdf_report.unionByName(xls_report)
