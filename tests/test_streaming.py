"""Continuous ingest ends in the same tables as one batch import, across batches and restarts."""

import os

import pandas as pd

from compare import diff, spark_rows
from pyspark.sql import functions as F

from shopledger.plans import imports
from shopledger.sources.tables import read_table
from shopledger.streaming.arrivals import (
    IngestLayout,
    current_bank_after_ingest,
    current_terminal_after_ingest,
    start_ingest,
)


def _land(src, landing, part, parts):
    """Land one slice (in arrival order) of the statement and terminal files as its own Parquet files."""
    for name in ("statement_files", "terminal_files"):
        df = pd.read_parquet(os.path.join(src, f"{name}.parquet")).sort_values(["received_at", "file_id"])
        chunk = df.iloc[part * len(df) // parts : (part + 1) * len(df) // parts]
        chunk.to_parquet(os.path.join(landing, f"{name}_{part:03d}.parquet"), index=False)


def _without_ids(df, cols):
    return df.select(*[c for c in cols if c != "id"])


def test_stream_matches_batch_import_across_restarts(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.01")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    layout = IngestLayout(os.path.join(scratch_dir, "ingest"))
    base_bank = read_table(spark, src, "bank_movements")
    base_terminal = read_table(spark, src, "terminal_movements")

    def run():
        for q in start_ingest(spark, landing, layout, max_files_per_trigger=1):
            q.awaitTermination()

    # Two slices arrive, the job stops, two more arrive and it restarts from its checkpoint.
    for part in range(2):
        _land(src, landing, part, 4)
    run()
    for part in range(2, 4):
        _land(src, landing, part, 4)
    run()
    got_bank = current_bank_after_ingest(spark, base_bank, layout)
    first = got_bank.count()
    run()
    assert current_bank_after_ingest(spark, base_bank, layout).count() == first

    want_bank, _ = imports.merge_bank_statements(base_bank, read_table(spark, src, "statement_files"))
    cols = [c for c in got_bank.columns if c != "id"]
    assert diff(spark_rows(got_bank.select(*cols)), spark_rows(want_bank.select(*cols))) is None

    got_term = current_terminal_after_ingest(spark, base_terminal, layout)
    want_term, _ = imports.merge_terminal_files(base_terminal, read_table(spark, src, "terminal_files"))
    cols = [c for c in got_term.columns if c != "id"]
    assert diff(spark_rows(got_term.select(*cols)), spark_rows(want_term.select(*cols))) is None


def test_replayed_batch_imports_nothing_twice(spark, data_dir, scratch_dir):
    from shopledger.streaming.arrivals import import_statement_batch

    src = os.path.join(data_dir, "sf0.01")
    layout = IngestLayout(os.path.join(scratch_dir, "replay"))
    base_bank = read_table(spark, src, "bank_movements")
    files = read_table(spark, src, "statement_files").filter(F.col("file_id") <= 10)
    import_statement_batch(spark, files, layout)
    once = current_bank_after_ingest(spark, base_bank, layout).count()
    import_statement_batch(spark, files, layout)
    assert current_bank_after_ingest(spark, base_bank, layout).count() == once


def test_ingest_job_result_equals_batch_import(spark, data_dir):
    from shopledger.plans import jobs

    src = os.path.join(data_dir, "sf0.01")
    got = jobs.ingest_arriving_files(spark, src)
    want, _ = imports.merge_bank_statements(read_table(spark, src, "bank_movements"), read_table(spark, src, "statement_files"))
    cols = [c for c in got.columns if c != "id"]
    assert diff(spark_rows(got.select(*cols)), spark_rows(want.select(*cols))) is None


def test_files_are_known_by_id_and_order_follows_arrival_not_batches(spark, scratch_dir):
    from datetime import datetime

    from shopledger.plans import jobs
    from shopledger.sources.tables import SCHEMAS

    # Made-up statements: two files share a path, and the one received later lands first.
    def file(i, hour, text):
        body = f"Data mov.;Data-valor;Descrição;Montante;Saldo\r\n01-12-2025;01-12-2025;{text};10,00;\r\n"
        return (i, "/landing/bank/1/a.csv", 1, datetime(2026, 1, 1, hour), bytearray(body.encode("cp1252")))

    root, landed, out = f"{scratch_dir}/tables", f"{scratch_dir}/landed", f"{scratch_dir}/job"
    for name in ("bank_movements", "terminal_movements"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([], SCHEMAS["terminal_files"]).write.parquet(f"{landed}/terminal_files.parquet")

    def land_and_run(name, *files):
        spark.createDataFrame(files, SCHEMAS["statement_files"]).write.mode("append").parquet(f"{landed}/{name}.parquet")
        rows = jobs.ingest_arriving_files(spark, root, landed, out).orderBy("id").collect()
        return [(row.description, row.loaded_at.hour) for row in rows]

    assert land_and_run("statement_files", file(2, 9, "CAFÉ")) == [("CAFÉ", 9)]
    assert land_and_run("statement_files_old", file(9, 9, "NEIGHBOUR")) == [("CAFÉ", 9)]
    assert land_and_run("statement_files", file(1, 8, "Cafe"), file(3, 10, "B")) == [("CAFÉ", 9), ("B", 10)]
    assert land_and_run("statement_files", file(3, 10, "B")) == [("CAFÉ", 9), ("B", 10)]
