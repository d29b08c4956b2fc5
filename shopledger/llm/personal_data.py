"""Find and mask personal data in texts.

One Aho-Corasick pass finds anchors: at-signs, URL schemes, plus signs and digits.
A small parser for each kind then expands the anchor to its full boundary and
validates it. A character belongs to at most one span of a kind.

========  =======================================================================
email     local part, at-sign, host with at least one dot
ip        four decimal parts, none above 255
card      16 to 19 digits, single blanks or hyphens between them, Luhn check digit
phone     plus sign and 8 to 15 digits with usual punctuation
account   IBAN with a right mod-97 check
login     URL that carries a user name
========  =======================================================================

Positions count code points, end exclusive. A null or empty text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "account", "login")

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
# Letters and digits of an IBAN by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}
_LOGIN = re.compile(r"[^\s/@<>\"']+@[A-Za-z0-9.-]+(?:[:/?#][^\s<>\"']*)?")


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for needle in ("@", "+", "://", *"0123456789"):
        automaton.add_word(needle, needle)
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _account_length(candidate: str) -> int:
    """Length of the IBAN that a candidate starts with, else 0. Capitals and numbers after an IBAN look like more of it."""
    groups = candidate.split(" ")
    for n in range(1, len(groups)):
        head = " ".join(groups[:n])
        if len(head) - n + 1 == _IBAN_LENGTHS.get(head[:2]) and _iban(head):
            return len(head)
    return len(candidate) if _iban(candidate) else 0


def find(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans of one text by kind as listed in KINDS, then by start."""
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    ip_done = card_done = 0
    for at, needle in anchors.iter(text):
        if needle == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (host := _HOST.match(text, at + 1)):
                take("email", start, host.end(), True)
        elif needle == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 8 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif needle == "://":
            start = at - 2
            while start > done["login"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < at - 2 and (m := _LOGIN.match(text, at + 1)):
                take("login", start, m.end(), True)
        else:
            if at >= ip_done:
                if m := _IP.match(text, at):
                    take("ip", at, m.end(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split(".")))
                    ip_done = m.end()
                else:
                    ip_done = _DIGITS.match(text, at).end()
            if at >= card_done:
                if m := _CARD.match(text, at):
                    digits = m[0].replace(" ", "").replace("-", "")
                    take("card", at, m.end(), 16 <= len(digits) <= 19 and _luhn(digits))
                    card_done = m.end()
                else:
                    card_done = at + 1
            if at - 2 >= done["account"] and (m := _IBAN.match(text, at - 2)):
                if (at < 3 or not text[at - 3].isalnum()) and (length := _account_length(m[0])):
                    take("account", at - 2, at - 2 + length, True)
    return [span for kind in KINDS for span in found[kind]]


def _span_lists(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    anchors = _anchors()
    for batch in texts:
        found = [[{"kind": k, "start": s, "end": e} for k, s, e in find(t or "", anchors)] for t in batch.to_pylist()]
        yield pa.array(found, type=_SPANS_ARROW)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    kept, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            kept.append(f"{text[done:start]}<{kind}>")
        done = max(done, end)
    return "".join([*kept, text[done:]])


def _masked_texts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    anchors = _anchors()
    for batch in texts:
        yield pa.array([t and masked(t, find(t, anchors)) for t in batch.to_pylist()], type=pa.string())


def personal_spans(text: Column) -> Column:
    """Every span of a text, by kind as listed in KINDS, then by start."""
    return F.arrow_udf(_span_lists, SPANS)(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same documents with personal data in the text replaced by its kind; null texts stay null."""
    return docs.withColumn(text_col, F.arrow_udf(_masked_texts, "string")(F.col(text_col)))
