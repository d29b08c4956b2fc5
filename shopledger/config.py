"""Business literals of a Portuguese retail shop's books, gathered in one place.

Operators take these as defaults so a different shop (another bank layout, other
payment-method names) can pass its own values without touching operator code.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ShopConfig:
    # Till payment methods, compared exactly as stored.
    cash_method: str = "Dinheiro"
    card_method: str = "Cartão Débito"
    # Bank description markers for card settlements and cash deposits (case-sensitive).
    pos_marker: str = "POS VENDAS"
    deposit_marker: str = "DEPOSITO"
    # Category given to debits that no rule matches.
    unclassified: str = "Unclassified"
    # A difference above this many euros needs a person to look at it.
    review_threshold: str = "50.00"
    # Reporting range used by the dashboard-style reports.
    range_start: _dt.date = _dt.date(2022, 1, 1)
    range_end: _dt.date = _dt.date(2025, 12, 31)
    # Date written into a deposit note when no earlier deposit exists.
    no_deposit_date: _dt.date = _dt.date(1900, 1, 1)


DEFAULT = ShopConfig()

MONEY = "decimal(12,2)"
TOTAL = "decimal(22,2)"
