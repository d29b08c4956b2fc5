"""Classification by many rules equals testing every rule on every description, on rules and debits made up for the test."""

import random
import re
from datetime import date, datetime
from decimal import Decimal
from functools import cache

import pytest

from shopledger.operators import classify
from shopledger.sources.tables import SCHEMAS

WORDS = ["compra", "pag", "água", "AGUA", "luz", "x", "a\\b", "50", "é", "🐟 mar", "loja", ".*"]


def folded(text):
    return text.lower().replace("á", "a").replace("é", "e")


@cache
def holds(pattern, literal):
    """What tells whether a description, in lower case or folded, holds the pattern."""
    if literal or not set(pattern) & {"%", "_"}:
        part = pattern.lower() if literal else folded(pattern)
        return lambda text: part in text
    return re.compile("".join({"%": ".*", "_": "."}.get(c) or re.escape(c) for c in folded(pattern)), re.S).search


@pytest.fixture(scope="module")
def cases(spark):
    rng = random.Random(3)

    def text(most, extra=()):
        return rng.choice(["", " "]).join(rng.choice([*WORDS, *extra]) for _ in range(rng.randint(1, most)))

    patterns = ["", "%", "_", "x", "%%a", None, "compra", "compra"] + [text(4, ("%", "_")) for _ in range(400)]
    rules = [(i, p, f"c{i % 50}", rng.choice([None, 1, 2])) for i, p in enumerate(patterns, 1)]
    rules += rules[6:30]  # repeated rows
    # Many rules that share a beginning, as generated lists do; few descriptions hold one of them.
    rules += [(i, f"compra loja {i}", "shop", 0) for i in range(1000, 31000)]
    texts = [None, "", "ab", "COMPRA LOJA 20177"] + [text(6) for _ in range(150)]
    day = date(2024, 1, 5)
    bank = [(i, 1, day, day, t, Decimal(-i), "debit", None, datetime(2024, 2, 1)) for i, t in enumerate(texts, 1)]
    frames = spark.createDataFrame(bank, SCHEMAS["bank_movements"]), spark.createDataFrame(rules, SCHEMAS["expense_rules"])
    return dict(enumerate(texts, 1)), rules, *frames


def hits(text, rules, literal=False):
    if text is None:
        return []
    text = text.lower() if literal else folded(text)
    return [r for r in rules if r[1] is not None and holds(r[1], literal)(text)]


def test_all_matches(cases):
    texts, rules, bank, table = cases
    want = sorted((i, r[0]) for i, t in texts.items() for r in hits(t, rules) or [(0,)])
    found = classify.classify_all_matches(bank, table).select("id", "rule_id").collect()
    assert sorted((row.id, row.rule_id or 0) for row in found) == want


def test_best_match(cases):
    texts, rules, bank, table = cases

    def best(text):
        order = [(r[3] is not None, r[3] or 0, -len(r[1].encode()), r[0], r[2]) for r in hits(text, rules)]
        return min(order)[-1] if order else "Unclassified"

    found = classify.classify_best_match(bank, table).select("id", "category").collect()
    assert dict(map(tuple, found)) == {i: best(t) for i, t in texts.items()}


def test_first_match(cases, spark):
    texts, rules, bank, table = cases
    stored = spark.createDataFrame([], SCHEMAS["rule_assignments"])
    rules = [r for r in rules if r[1] != ""]
    table = table.filter("description_pattern <> ''")
    want = {i: min(found)[2] for i, t in texts.items() if (found := [(r[0], r[1], r[2]) for r in hits(t or "", rules, True)])}
    assert dict(map(tuple, classify.classify_first_match(bank, table, stored).collect())) == want


def test_without_rules_nothing_is_classified(cases):
    _, _, bank, table = cases
    assert {row.category for row in classify.classify_best_match(bank, table.limit(0)).collect()} == {"Unclassified"}
