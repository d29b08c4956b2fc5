"""Show how text filters overlap: what each one removes in every order they could run in.

A document is reduced to the set of filters it fails, and equal sets of one part of
the corpus are counted together: five filters leave at most 32 cells a part, whatever its
size. Each cell then folds across the array of all filter orders. It gives one weighted
struct for each order and step, and elementwise sums merge the structs of a part.

Defined cases: a null text is empty; a null part is the empty string; of repeated labels any
that says so counts. Rows that share both id and text are not copies of each other, and a
row without id is never a copy. An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKUP = "[#$%&*|]"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: str, words: str) -> dict[str, Column]:
    """Filters on a text column and the column with its words: too short, repetitive, shouting, or with markup."""
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    return {
        "A": n_words < LEAST_WORDS,
        "B": 100 * distinct < LEAST_DISTINCT_PERCENT * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
        "D": F.col(text).rlike(MARKUP),
    }


def _flagged(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> tuple[DataFrame, str]:
    """For each document the bits of the filters it fails, and the filters' letters in the order of their bits.

    The last filter, E, fails texts that a smaller id also has. One pass reads the texts.
    """
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    tests = text_failures("text", "words")
    bits = [F.when(fails, 1 << at).otherwise(0) for at, fails in enumerate(tests.values())]
    marked = texts.select(
        "id", "part", F.unhex(F.sha2("text", 256)).alias("text_hash"), reduce(Column.bitwiseOR, bits).alias("failed")
    ).checkpoint()
    first = marked.groupBy("text_hash").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    repeated = F.col("first").isNull() & F.col("id").isNotNull()
    found = marked.join(first, ["text_hash", "id"], "left").withColumn(
        "failed", F.col("failed") + F.when(repeated, 1 << len(tests)).otherwise(0)
    )
    return found, "".join(tests) + "E"


def _folded(cell: Column, orders: Column, size: int) -> Column:
    """One struct of counts for each order and step, from a cell's ``failed`` bits and its document counts.

    ``orders`` holds the filters' bits of all orders, one order of ``size`` filters after the other.
    """

    def step(bit: Column, at: Column) -> Column:
        before = F.aggregate(F.slice(orders, at - at % size + 1, at % size), F.lit(0), lambda bits, b: bits.bitwiseOR(b))
        gone = cell["failed"].bitwiseAND(before) != 0
        fails = cell["failed"].bitwiseAND(bit) != 0
        counts = {
            "kept": (~gone & ~fails, "docs"),
            "removed": (~gone & fails, "docs"),
            "redundant": (gone & fails, "docs"),
            "unique_fails": (cell["failed"] == bit, "docs"),
            "good_lost": (~gone & fails, "good"),
            "toxic_lost": (~gone & fails, "toxic"),
        }
        return F.struct(*(F.when(holds, cell[n]).otherwise(F.lit(0).cast("long")).alias(c) for c, (holds, n) in counts.items()))

    return F.transform(orders, step)


def _merged(cells: Column) -> Column:
    """Elementwise sums of equally long arrays of structs."""

    def add(one: Column, other: Column) -> Column:
        return F.zip_with(one, other, lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in COUNTS)))

    return F.aggregate(F.slice(cells, 2, F.size(cells)), cells[0], add)


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source"
) -> DataFrame:
    """For each ``part``, ``filter_order`` and ``step``, what the filter of that step does there.

    ``kept`` documents are left after it and ``removed`` ones go in it; ``redundant`` ones fail
    it but went earlier; ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost``
    are removed documents that ``labels`` marks with quality or toxic 1. ``shapley`` sums what
    the filter removes over all orders.
    """
    flagged, letters = _flagged(docs, id_col, text_col, part_col)
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    cells = (
        flagged.join(marks, "id", "left")
        .groupBy("part", "failed")
        .agg(
            F.count("*").alias("docs"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )
    size, names = len(letters), ["".join(order) for order in permutations(letters)]
    orders = F.lit(np.array([1 << letters.index(letter) for name in names for letter in name], np.int32))
    parts = (
        cells.groupBy("part")
        .agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("cells"))
        .select("part", _merged(F.transform("cells", lambda cell: _folded(cell, orders, size))).alias("steps"))
    )

    removed = F.zip_with(orders, "steps", lambda bit, s: F.struct(bit.alias("bit"), s["removed"].alias("n")))

    def over_all_orders(bit: int) -> Column:
        return F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + F.when(r["bit"] == bit, r["n"]).otherwise(0))

    totals = [c for at, letter in enumerate(letters) for c in (F.lit(letter), over_all_orders(1 << at))]
    rows = (
        parts.withColumn("removed", removed)
        .select("part", "steps", F.create_map(*totals).alias("totals"))
        .select("part", "totals", F.posexplode("steps").alias("at", "counts"))
        .withColumn("filter_order", F.split(F.lit(",".join(names)), ",")[F.floor(F.col("at") / size).cast("int")])
        .withColumn("step", (F.col("at") % size + 1).cast("int"))
    )
    return rows.select(
        "part",
        "filter_order",
        "step",
        *(F.col("counts")[c].alias(c) for c in COUNTS),
        F.col("totals")[F.substring("filter_order", F.col("step"), 1)].alias("shapley"),
    )
