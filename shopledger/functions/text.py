"""Text folding and label cleaning as native Spark column expressions.

Everything here returns a ``Column`` built from built-in functions, so it runs
inside whole-stage code generation on the executors and never in Python.
"""

from __future__ import annotations

import codecs
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Map every precomposed Latin letter with diacritics to its base letter.

    Built from the Unicode decomposition of the Latin blocks (U+00C0-U+024F and
    U+1E00-U+1EFF): a letter whose canonical decomposition is one ASCII letter
    followed only by combining marks maps to that ASCII letter.
    """
    src, dst = [], []
    for block in (range(0x00C0, 0x0250), range(0x1E00, 0x1F00)):
        for cp in block:
            ch = chr(cp)
            dec = unicodedata.normalize("NFD", ch)
            if len(dec) > 1 and dec[0].isascii() and dec[0].isalpha() and all(
                unicodedata.combining(c) for c in dec[1:]
            ):
                src.append(ch)
                dst.append(dec[0])
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def _combining_marks() -> str:
    """Nonspacing combining marks of the combining-diacritics blocks (as left by decomposed text)."""
    blocks = (range(0x0300, 0x0370), range(0x1AB0, 0x1B00), range(0x1DC0, 0x1E00), range(0x20D0, 0x2100), range(0xFE20, 0xFE30))
    return "".join(chr(cp) for block in blocks for cp in block if unicodedata.category(chr(cp)) == "Mn")


COMBINING_MARKS = _combining_marks()


def _cp1252_table() -> tuple[str, str]:
    """Bytes 0x80-0x9F read as ISO-8859-1 versus their cp1252 meaning.

    The five byte values that cp1252 leaves undefined become U+FFFD.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        src.append(chr(b))
        dst.append(codecs.decode(bytes([b]), "cp1252", errors="replace"))
    return "".join(src), "".join(dst)


LATIN1_C1, CP1252_C1 = _cp1252_table()


def strip_accents(c: Column) -> Column:
    """Remove diacritics, both precomposed and decomposed (combining marks).

    One character-map pass: accented letters map to their base letter and
    combining marks map to nothing.
    """
    return F.translate(c, ACCENTED + COMBINING_MARKS, UNACCENTED)


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and no-break spaces too)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def fold(c: Column) -> Column:
    """Case- and accent-insensitive form of a text, used for keys and matching."""
    return F.lower(strip_accents(c))


def fold_key(c: Column) -> Column:
    """Folded and trimmed text, the form natural keys compare on."""
    return fold(F.trim(c))


def normalize_label(c: Column) -> Column:
    """Header-name form: accents stripped, lower case, non-word characters removed."""
    return F.regexp_replace(fold(c), r"(?U)[^\w]", "")


def clean_terminal_id(c: Column, empty_as_null: bool = True) -> Column:
    """Keep only the digits of a terminal id, leading zeros included."""
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.nullif(digits, F.lit("")) if empty_as_null else F.coalesce(digits, F.lit(""))


def decode_cp1252(content: Column) -> Column:
    """Decode cp1252 bytes: NUL bytes dropped, undefined bytes as U+FFFD."""
    text = F.decode(content, "ISO-8859-1")
    return F.translate(F.translate(text, "\u0000", ""), LATIN1_C1, CP1252_C1)


def split_lines(text: Column) -> Column:
    """Split text into lines at CR LF, LF, CR or form feed."""
    return F.split(text, "\r\n|[\n\r\f]")


def repair_terminal_line(line: Column) -> Column:
    """Undo the spreadsheet damage found in card-terminal exports.

    In order: ``="000123"`` or ``=""000123""`` becomes ``123`` (leading zeros
    dropped, one digit always kept); ``771",15`` becomes ``771.15``; remaining
    quotes are removed; white space is collapsed and trimmed.
    """
    unwrapped = F.regexp_replace(line, r'="+0*([0-9]+)"+', "$1")
    decimal = F.regexp_replace(unwrapped, r'([0-9])",([0-9])', "$1.$2")
    unquoted = F.regexp_replace(decimal, '"', "")
    return F.trim(F.regexp_replace(unquoted, r"(?U)\s+", " "))
