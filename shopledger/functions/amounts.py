"""Money parsing for the three number dialects found in shop exports.

Each function maps a string column to ``DECIMAL(12,2)`` with native expressions;
text that is not a number gives null, never an error (ANSI-safe ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.config import MONEY


def _to_money(c: Column) -> Column:
    # Exact decimal rounding to cents (half up); text that is no number, or is out of range, becomes null.
    return c.try_cast(MONEY)


def lenient_amount(c: Column) -> Column:
    """Card-terminal and bank statement amounts (``1.736,10``, ``771.15``, ``123 45``).

    Trim and collapse white space; digits, one blank and one or two digits is a
    decimal number; otherwise commas become dots and only the last dot is kept
    as the decimal point. Anything else is null.

    Each step is applied once, left to right, so the expression stays linear
    (no branch repeats the work of another).
    """
    s = F.trim(F.regexp_replace(c, r"(?U)\s+", " "))
    spaced = F.regexp_replace(s, r"^([0-9]+) ([0-9]{1,2})$", "$1.$2")
    dotted = F.translate(spaced, ",", ".")
    # Remove every dot that has another dot after it.
    single_dot = F.regexp_replace(dotted, r"\.(?=.*\.)", "")
    return _to_money(single_dot)


def pt_amount(c: Column) -> Column:
    """Portuguese till amounts (``1 234,50 €``, ``542,420€``).

    Removes the euro sign, no-break spaces, spaces and every dot; the comma is
    the decimal point; a leading minus is kept.
    """
    return _to_money(F.translate(F.translate(c, "€\u00a0 .", ""), ",", "."))


def tab_amount(c: Column) -> Column:
    """Positional terminal amounts, where a tab is the decimal point (``1.245\\t52``)."""
    return _to_money(F.translate(F.translate(c, ".", ""), "\t", "."))
