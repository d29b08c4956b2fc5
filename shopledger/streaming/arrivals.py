"""Continuous import of landed statement and terminal files.

Landed files arrive as new Parquet files of file rows (``statement_files`` /
``terminal_files`` layout) in a landing folder. A file stream picks up each new
Parquet file once (its checkpoint records what was read) and a ``foreachBatch`` step
parses the batch once, appends its rows to an import log, then its per-file results:

- a landed file is known by its ``file_id``: one that has a result is skipped, and rows that an
  interrupted attempt already logged are not written again, so a replayed batch imports nothing twice;
- the log keeps file, line and arrival of each row but no id. Ids are given when the
  current tables are read, in (``received_at``, ``file_id``, line) order, so they don't depend
  on how files were split into batches. While files arrive in order, ids given earlier stay.

The current tables are the upserts over the base table plus the import log, so
a batch appends instead of rewriting a table, and a restart resumes from the
checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopledger.operators import upserts
from shopledger.plans import imports
from shopledger.sources import landing
from shopledger.sources.tables import SCHEMAS, materialize


def _log_schema(table: str, columns: list[str], *more: T.StructField) -> T.StructType:
    """Imported rows as they are logged: their file and line, then the table's own columns."""
    source = [f for f in SCHEMAS["statement_files"].fields if f.name in ("file_id", "path", "received_at")]
    return T.StructType([*source, T.StructField("line_no", T.IntegerType()), *(f for f in SCHEMAS[table].fields if f.name in columns), *more])


BANK_LOG_SCHEMA = _log_schema("bank_movements", imports.BANK_IMPORT_COLUMNS)
TERMINAL_LOG_SCHEMA = _log_schema("terminal_movements", imports.TERMINAL_IMPORT_COLUMNS, T.StructField("positional", T.BooleanType()))
RESULT_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), *SCHEMAS["import_reports"].fields])


@dataclass(frozen=True)
class IngestLayout:
    """Where an ingest job keeps its import log, per-file results and stream checkpoints."""

    root: str

    @property
    def bank_rows(self) -> str:
        return f"{self.root}/bank_rows"

    @property
    def terminal_rows(self) -> str:
        return f"{self.root}/terminal_rows"

    def reports(self, kind: str) -> str:
        """Per-file results of one importer kind (each stream appends to its own folder)."""
        return f"{self.root}/import_reports/{kind}"

    def checkpoint(self, kind: str) -> str:
        return f"{self.root}/checkpoints/{kind}"


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A log folder, or an empty frame of its schema when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def _fresh_files(spark: SparkSession, files: DataFrame, layout: IngestLayout, kind: str) -> DataFrame:
    done = read_log(spark, layout.reports(kind), RESULT_SCHEMA).select("file_id")
    return files.join(done, "file_id", "left_anti")


def _log_rows(spark: SparkSession, rows: DataFrame, path: str, schema: T.StructType) -> None:
    """Append imported rows of all files that the log has no rows of."""
    logged = read_log(spark, path, schema).select("file_id").distinct()
    rows.select(*schema.names).join(logged, "file_id", "left_anti").write.mode("append").parquet(path)


def import_statement_batch(spark: SparkSession, files: DataFrame, layout: IngestLayout) -> None:
    """Import one batch of landed statement files into the bank import log."""
    parsed = materialize(landing.parse_bank_lines(_fresh_files(spark, files, layout, "bank")))
    _log_rows(spark, landing.bank_rows(parsed), layout.bank_rows, BANK_LOG_SCHEMA)
    landing.bank_report(parsed, "file_id").select(*RESULT_SCHEMA.names).write.mode("append").parquet(layout.reports("bank"))


def import_terminal_batch(spark: SparkSession, files: DataFrame, layout: IngestLayout) -> None:
    """Import one batch of landed terminal files (both dialects) into the terminal import log."""
    files = _fresh_files(spark, files, layout, "tpa")
    parsed = materialize(landing.parse_terminal_lines(files))
    positional_rows, positional_report = landing.terminal_positional_rows(files, "file_id")
    both = (
        landing.terminal_rows(parsed)
        .withColumn("positional", F.lit(False))
        .unionByName(positional_rows.withColumn("positional", F.lit(True)))
    )
    _log_rows(spark, both, layout.terminal_rows, TERMINAL_LOG_SCHEMA)
    results = landing.terminal_report(parsed, "file_id").unionByName(positional_report)
    results.select(*RESULT_SCHEMA.names).write.mode("append").parquet(layout.reports("tpa"))


def current_bank_after_ingest(spark: SparkSession, base_bank: DataFrame, layout: IngestLayout) -> DataFrame:
    """The bank table: upsert over the base rows followed by every imported row."""
    base = base_bank.select(*upserts.BANK_COLUMNS)
    imported = imports.bank_rows_as_ledger(read_log(spark, layout.bank_rows, BANK_LOG_SCHEMA), base)
    return upserts.upsert_bank_movements(base.unionByName(imported))


def current_terminal_after_ingest(spark: SparkSession, base_terminal: DataFrame, layout: IngestLayout) -> DataFrame:
    """The terminal table: header-based rows merged by terminal and day, positional rows appended."""
    base = base_terminal.select(*upserts.TERMINAL_COLUMNS)
    logged = read_log(spark, layout.terminal_rows, TERMINAL_LOG_SCHEMA)
    imported = imports.terminal_rows_as_ledger(logged, base, keep=("positional",))
    merged = upserts.upsert_terminal_movements(base.unionByName(imported.filter(~F.col("positional")).drop("positional")))
    return merged.unionByName(imported.filter("positional").drop("positional"))


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    layout: IngestLayout,
    statement_glob: str = "statement_files*.parquet",
    terminal_glob: str = "terminal_files*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the two file streams; returns the running queries.

    A table may be a file or a folder of part files whose own name matches its pattern.
    ``available_now`` processes everything landed so far and stops, which is how
    a scheduled job runs; otherwise the streams keep watching the folder.
    """
    queries = []
    for kind, glob, schema, step in (
        ("bank", statement_glob, SCHEMAS["statement_files"], import_statement_batch),
        ("tpa", terminal_glob, SCHEMAS["terminal_files"], import_terminal_batch),
    ):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(f"{landing_dir.rstrip('/')}/{glob}")

        def run(files: DataFrame, batch_id: int, step=step) -> None:
            step(spark, files, layout)

        writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", layout.checkpoint(kind))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries
