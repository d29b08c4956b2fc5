"""Merging re-imported rows into one current row per natural key.

Every loader appends; the "current" tables are these merges over the append log.
Because later loads carry higher ids, merging new rows into an already merged
table gives the same result as merging the whole log, so a daily job only
needs ``merge(current ∪ new rows)``.
Each merge is one hash-partitioned aggregation with map-side partial
aggregation, so a key repeated by many overlapping statements is collapsed
before the shuffle and a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.text import fold_key

BANK_COLUMNS = [
    "id",
    "account_id",
    "movement_date",
    "transaction_date",
    "description",
    "amount",
    "transaction_type",
    "source_file",
    "loaded_at",
]
SALES_COLUMNS = [
    "id",
    "account_id",
    "shop_id",
    "sale_date",
    "payment_method",
    "amount",
    "description",
    "source_file",
    "loaded_at",
]
TERMINAL_COLUMNS = [
    "id",
    "account_id",
    "data",
    "tpa_number",
    "montante",
    "dc",
    "tsc",
    "montante_liquido",
    "source_file",
    "loaded_at",
]


def _merge(rows: DataFrame, key: list, first_cols: list[str], last_cols: list[str], out_cols: list[str]) -> DataFrame:
    # One aggregate per column, so Catalyst drops the ones a report does not use
    # (and their columns from the scan). Ids are unique, so min_by/max_by over id
    # pick exactly the key's first and last insert.
    aggs = []
    for c in out_cols:
        if c in key:
            continue
        if c == "id":
            aggs.append(F.min("id").alias("id"))
        elif c in first_cols:
            aggs.append(F.min_by(c, "id").alias(c))
        else:
            aggs.append(F.max_by(c, "id").alias(c))
    return rows.groupBy(*key).agg(*aggs).select(*out_cols)


def upsert_bank_movements(rows: DataFrame) -> DataFrame:
    """One current bank row per bank key.

    ``id`` and ``movement_date`` come from the key's first insert; description,
    type, source file and load time from its last. Two genuine transactions that
    share a key collapse into one, as overlapping statements cannot be told apart.
    """
    # Most descriptions are their key in capitals; those are made from it again, not shuffled beside it.
    capitals = F.upper("_desc_key")
    keyed = rows.select(*BANK_COLUMNS, fold_key(F.col("description")).alias("_desc_key")).withColumn(
        "description", F.when(F.col("description") != capitals, F.col("description"))
    )
    merged = _merge(
        keyed,
        ["account_id", "transaction_date", "amount", "_desc_key"],
        ["id", "movement_date", "account_id", "transaction_date", "amount"],
        ["id", "description", "transaction_type", "source_file", "loaded_at"],
        [*BANK_COLUMNS, "_desc_key"],
    )
    return merged.withColumn("description", F.coalesce("description", capitals)).select(*BANK_COLUMNS)


def upsert_till_sales(rows: DataFrame) -> DataFrame:
    """One current till total per shop, day and folded payment method.

    The last import's amount replaces earlier ones (never added); every other
    column, the method's spelling included, comes from the first import.
    """
    keyed = rows.select(*SALES_COLUMNS, fold_key(F.col("payment_method")).alias("_method_key"))
    return _merge(
        keyed,
        ["shop_id", "sale_date", "_method_key"],
        ["id", "account_id", "shop_id", "sale_date", "payment_method", "description", "source_file", "loaded_at"],
        ["id", "amount"],
        SALES_COLUMNS,
    )


def upsert_terminal_movements(rows: DataFrame) -> DataFrame:
    """One current terminal row per account, day and terminal id (compared exactly).

    Gross, sign flag, fee and net come from the last export, nulls included;
    id, source file and load time from the first.
    """
    return _merge(
        rows.select(*TERMINAL_COLUMNS),
        ["account_id", "data", "tpa_number"],
        ["id", "account_id", "data", "tpa_number", "source_file", "loaded_at"],
        ["id", "montante", "dc", "tsc", "montante_liquido"],
        TERMINAL_COLUMNS,
    )


def next_id_base(current: DataFrame) -> DataFrame:
    """One-row frame with the largest id of a table (0 when empty), as ``id_base``."""
    return current.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("id_base"))
