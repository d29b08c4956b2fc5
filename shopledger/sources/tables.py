"""Typed ledger tables: schemas, reading, creating and writing.

Tables are Parquet folders named after the table under one root folder. Readers
always pass an explicit schema, so an empty or freshly created table has the
same types as a full one, and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(12, 2)

SCHEMAS: dict[str, T.StructType] = {
    "bank_movements": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("movement_date", T.DateType()),
            T.StructField("transaction_date", T.DateType()),
            T.StructField("description", T.StringType()),
            T.StructField("amount", _MONEY),
            T.StructField("transaction_type", T.StringType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "till_sales": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("shop_id", T.LongType()),
            T.StructField("sale_date", T.DateType()),
            T.StructField("payment_method", T.StringType()),
            T.StructField("amount", _MONEY),
            T.StructField("description", T.StringType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "terminal_movements": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("data", T.DateType()),
            T.StructField("tpa_number", T.StringType()),
            T.StructField("montante", _MONEY),
            T.StructField("dc", T.StringType()),
            T.StructField("tsc", _MONEY),
            T.StructField("montante_liquido", _MONEY),
            T.StructField("source_file", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "shops": T.StructType(
        [
            T.StructField("shop_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("shop_name", T.StringType()),
            T.StructField("terminals", T.ArrayType(T.StringType())),
            T.StructField("opened_on", T.DateType()),
            T.StructField("closed_on", T.DateType()),
        ]
    ),
    "expense_rules": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("description_pattern", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("priority", T.IntegerType()),
        ]
    ),
    "rule_assignments": T.StructType(
        [
            T.StructField("transaction_id", T.LongType()),
            T.StructField("category", T.StringType()),
            T.StructField("classified_at", T.TimestampType()),
        ]
    ),
    "rule_changes": T.StructType(
        [
            T.StructField("change_id", T.LongType()),
            T.StructField("action", T.StringType()),
            T.StructField("rule_id", T.LongType()),
            T.StructField("description_pattern", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("changed_at", T.TimestampType()),
        ]
    ),
    "statement_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "report_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("shop_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("text", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "workbook_rows": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("shop_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("sheet_no", T.IntegerType()),
            T.StructField("row_no", T.IntegerType()),
            T.StructField("cell_a", T.StringType()),
            T.StructField("date_text", T.StringType()),
            T.StructField("date_value", T.DateType()),
            T.StructField("method", T.StringType()),
            T.StructField("amount_text", T.StringType()),
            T.StructField("amount_number", T.DoubleType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "import_reports": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("message", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("min_date", T.DateType()),
            T.StructField("max_date", T.DateType()),
        ]
    ),
}
SCHEMAS["terminal_files"] = SCHEMAS["statement_files"]

# The tables a ledger root holds and that open_ledger_tables creates.
LEDGER_TABLES = ("bank_movements", "till_sales", "terminal_movements", "expense_rules", "rule_assignments")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a root folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def open_ledger_tables(spark: SparkSession, root: str, names=LEDGER_TABLES) -> dict[str, DataFrame]:
    """Create each ledger table as an empty typed table when absent, then scan them all.

    Creation uses save mode ``ignore``, so an existing table is never touched.
    """
    out = {}
    for name in names:
        path = table_path(root, name)
        spark.createDataFrame([], SCHEMAS[name]).write.mode("ignore").parquet(path)
        out[name] = read_table(spark, root, name)
    return out


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=(), cluster_by=()) -> None:
    """Write a table as Parquet; ``partition_by`` lays it out for partition pruning.

    ``cluster_by`` sorts rows inside each task before writing (no shuffle), so
    Parquet min/max statistics let later range filters on those columns skip
    row groups. By default an existing folder is an error, never silently replaced.
    """
    if cluster_by:
        df = df.sortWithinPartitions(*cluster_by)
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_report(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """Write a report as CSV with a header, JSON lines or Parquet into a folder.

    Every task writes its own part file; nothing passes through the driver. By
    default an existing folder is an error, never silently replaced.
    """
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.option("compression", "zstd").parquet(path)
    else:
        raise ValueError(f"unsupported report format {fmt!r}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut a small, reused intermediate's lineage with a reliable checkpoint when the session has a checkpoint folder.

    Without one the frame is returned as it is (and recomputed by each use).
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df
