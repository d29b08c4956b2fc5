"""Maintenance of the classification rule list.

The rule list is an admin-edited dimension of a few dozen rows. Its edits are
expressed as set operations; only the numbering of added rules follows the
change log in order, in a task that streams through it, never on the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RULE_COLUMNS = ["id", "description_pattern", "category", "priority"]


def seed_rules(spark: SparkSession, rules: DataFrame, defaults: Sequence[tuple[str, str]]) -> DataFrame:
    """Upsert a default (pattern, category) list into the rules by exact pattern.

    A rule whose pattern is a default takes that default's category (the last
    listed for the pattern) and keeps its id and priority. Each absent default
    pattern becomes one new rule with null priority and ids above the current
    maximum, in order of first appearance. Seeding the result again changes nothing.
    """
    schema = T.StructType(
        [
            T.StructField("pos", T.IntegerType()),
            T.StructField("pattern", T.StringType()),
            T.StructField("default_category", T.StringType()),
        ]
    )
    d = spark.createDataFrame([(i, p, c) for i, (p, c) in enumerate(defaults)], schema)
    per_pattern = d.groupBy("pattern").agg(
        F.min("pos").alias("first_pos"),
        F.max_by("default_category", "pos").alias("default_category"),
    )
    updated = (
        rules.join(per_pattern, rules["description_pattern"] == per_pattern["pattern"], "left")
        .select(
            "id",
            "description_pattern",
            F.when(F.col("pattern").isNotNull(), F.col("default_category")).otherwise(F.col("category")).alias("category"),
            "priority",
        )
    )
    base = rules.agg(F.coalesce(F.max("id"), F.lit(0)).alias("base")).scalar()
    new = per_pattern.join(rules, per_pattern["pattern"] == rules["description_pattern"], "left_anti")
    # The default list is a parameter of a handful of entries, so ranking it needs no partitioning.
    ranked = new.withColumn("n", F.row_number().over(Window.orderBy("first_pos")))
    added = ranked.select(
        (base + F.col("n")).cast("bigint").alias("id"),
        F.col("pattern").alias("description_pattern"),
        F.col("default_category").alias("category"),
        F.lit(None).cast("int").alias("priority"),
    )
    return updated.unionByName(added)


def _number_added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each added rule the id above the largest one present, from ids, additions and deletions in order."""
    present: set[int] = set()
    largest: list[int] = []  # heap of negated ids; deleted ones leave it when they reach the top

    def put(rule_id: int) -> None:
        present.add(rule_id)
        heapq.heappush(largest, -rule_id)

    for batch in batches:
        ids = batch.column("id").to_pylist()
        for row, action in enumerate(batch.column("action").to_pylist()):
            if action == "delete":
                present.discard(ids[row])
            elif action == "add":
                while largest and -largest[0] not in present:
                    heapq.heappop(largest)
                ids[row] = 1 - largest[0] if largest else 1
                put(ids[row])
            else:
                put(ids[row])
        numbered = batch.set_column(batch.schema.get_field_index("id"), "id", pa.array(ids, pa.int64()))
        yield numbered.filter(pc.fill_null(pc.equal(numbered.column("action"), "add"), False))


def apply_rule_changes(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a log of ``add``, ``edit`` and ``delete`` changes in ``change_id`` order.

    ``add`` takes the id one above the largest id present at that moment;
    ``edit`` replaces pattern and category of an existing id (priority stays);
    ``delete`` removes an existing id; a change naming a missing id does nothing.

    Only the ids of added rules depend on the order of the whole log. One task
    streams through the additions and those deletions that can touch the largest id:
    the largest rule that is never deleted stays, so smaller ids don't matter. Then the
    last changes of each id tell whether it exists and what it says.
    """
    order = F.struct("change_id", "action", "rule_id", "description_pattern", "category")
    log = changes.select(
        order.alias("at"), "action", F.col("rule_id").cast("bigint").alias("id"), "description_pattern", "category"
    )
    deleted = log.filter("action = 'delete'").select("id").distinct()
    ids = rules.select(F.col("id").cast("bigint").alias("id")).filter("id is not null")
    lowest = ids.join(deleted, "id", "left_anti").agg(F.max("id").alias("lowest"))
    above = F.coalesce(F.col("id") >= lowest.scalar(), F.lit(True))
    added = log.filter("action = 'add'")
    present = ids.filter(above).select(
        F.lit(None).cast(log.schema["at"].dataType).alias("at"),
        F.lit("present").alias("action"),
        "id",
        F.lit(None).cast("string").alias("description_pattern"),
        F.lit(None).cast("string").alias("category"),
    )
    numbered = (
        present.unionByName(added)
        .unionByName(log.filter("action = 'delete' and id is not null").filter(above))
        .repartition(1)
        .sortWithinPartitions("at")
        .mapInArrow(_number_added, log.schema)
    )
    exists = F.when(F.col("action").isin("add", "delete"), F.col("at"))
    last = (
        log.filter("action in ('edit', 'delete')")
        .unionByName(numbered)
        .groupBy(F.col("id").alias("changed_id"))
        .agg(
            F.max_by("action", exists).alias("last_action"),
            F.max_by(F.struct("description_pattern", "category"), "at").alias("said"),
        )
    )
    kept = (
        rules.join(last, rules["id"].eqNullSafe(last["changed_id"]), "left")
        .filter("last_action is null")
        .select(
            F.col("id").cast("bigint").alias("id"),
            *[F.when(F.col("said").isNull(), F.col(c)).otherwise(F.col("said")[c]).alias(c) for c in RULE_COLUMNS[1:3]],
            F.col("priority").cast("int").alias("priority"),
        )
    )
    new = last.filter("last_action = 'add'").select(
        F.col("changed_id").alias("id"), "said.*", F.lit(None).cast("int").alias("priority")
    )
    return kept.unionByName(new)


def list_rules(rules: DataFrame) -> DataFrame:
    """Rules in admin order: lower-cased category (null first), lower-cased pattern, id."""
    # The rule list is a small dimension; one ordered window over it is cheap.
    w = Window.orderBy(
        F.lower("category").asc_nulls_first(), F.lower("description_pattern").asc_nulls_first(), F.col("id")
    )
    return rules.select(F.row_number().over(w).alias("position"), *RULE_COLUMNS)


def distinct_categories(rules: DataFrame) -> DataFrame:
    """Distinct non-null rule categories in code-point order, numbered from 1."""
    cats = rules.select("category").filter(F.col("category").isNotNull()).distinct()
    return cats.select(F.row_number().over(Window.orderBy("category")).alias("position"), "category")
