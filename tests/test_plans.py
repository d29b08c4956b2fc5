"""Physical plans of the report and import jobs: no pairing of all rows, no Python in the plan, filters at the scan."""

import inspect
import os

import pytest

from shopledger.plans import imports, reports

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _jobs():
    for module in (reports, imports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and not name.startswith("current_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    yield name, fn


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name,job", list(_jobs()))
def test_no_all_pairs_and_no_python(spark, root, name, job):
    plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
    for op in BANNED:
        assert op not in plan, f"{name} plans {op}"


@pytest.fixture()
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_date_range_reaches_the_scan(spark, root, full_metadata):
    plan = reports.monthly_bank_flow(spark, root)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "bank_movements" in line][0]
    assert "GreaterThanOrEqual(transaction_date" in scan and "LessThanOrEqual(transaction_date" in scan


def test_drilldown_day_reaches_the_scan(spark, root, full_metadata):
    plan = reports.day_drilldown(spark, root)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(sale_date" in scan


def test_reports_read_only_the_columns_they_use(spark, root, full_metadata):
    plan = reports.monthly_debits(spark, root)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "source_file" not in scan and "loaded_at" not in scan and "movement_date" not in scan


def test_expense_drilldown_day_reaches_the_scan(spark, root, full_metadata):
    plan = reports.expense_day_drilldown(spark, root)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "EqualTo(transaction_date" in scan


def test_sales_trace_merges_the_bank_table_once(spark, root, full_metadata):
    # The merged credits are kept before the trace is planned, so its plan has no use for the table itself.
    plan = reports.trace_sales_to_bank(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "terminal_movements" in plan and "bank_movements" not in plan


def test_settlement_lag_merges_the_terminal_table_once(spark, root, full_metadata):
    lag = reports.settlement_lag(spark, root)
    lag.collect()
    plan = lag._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line or "Scan parquet" in line]
    assert len([line for line in scans if "terminal_movements" in line]) == 1
