"""Find secrets in texts with column functions alone.

Three kinds have a fixed shape:

=======  ===================================================================
assign   a name such as ``password`` or ``api_key``, a separator and 8 or more characters
access   ``AKIA`` and capitals or digits, 16 characters or more
hex      32 or more lower-case hexadecimal digits
=======  ===================================================================

The kind ``entropy`` finds the rest. A window slides over each long run of
letters, digits and base64 marks. The counts of its characters change by one
entering and one leaving character, and so does its Shannon entropy. Where the
entropy reaches the threshold of the run's character class, the covered stretch
is a secret, unless the run matches the allow list.

Positions count code points, end exclusive. Defined cases: a null or empty text has no
spans; texts of any length are scanned whole, in time proportional to their length; repeated rows get the same spans;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")
SPANS = "array<struct<start:bigint,kind_no:int,end:bigint,kind:string>>"

ASSIGNED = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""  # name, value
)
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

# Matches whose positions are added up together.
BLOCK = 64
WINDOW = 20
# Bits a character, for runs of hexadecimal digits and for all others.
HEX_ENTROPY = 3.0
MIXED_ENTROPY = 3.8
# Runs of only letters or only digits, UUIDs, paths of plain words, and stand-ins.
ALLOWED = (
    r"^[A-Za-z/_=-]+$|^[0-9/_=+-]+$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
    r"|(?i:example|placeholder|changeme|dummy|xxxx)"
)


def _named(value: Column, use) -> Column:
    """``use`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its start: the lengths of matches and of what stands between them add up to the positions.

    An array copies itself with each element added. So positions are first added up for blocks of
    matches, then inside each block, which keeps the work in proportion to the text.
    """
    empty = F.array().cast("array<struct<start:bigint,text:string>>")
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    zero = F.lit(0).cast("bigint")

    def length(piece: Column) -> Column:
        return F.length(piece["gap"]) + F.coalesce(F.length(piece["match"]), F.lit(0))

    def blocks(all_pieces: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_pieces), F.lit(BLOCK))
        return F.transform(firsts, lambda at: F.slice(all_pieces, at, F.lit(BLOCK)))

    def block_starts(all_blocks: Column) -> Column:
        start = F.struct(zero.alias("at"), F.array().cast("array<bigint>").alias("starts"))
        lengths = F.transform(all_blocks, lambda block: F.aggregate(block, zero, lambda n, piece: n + length(piece)))
        return F.aggregate(
            lengths,
            start,
            lambda s, n: F.struct((s["at"] + n).alias("at"), F.array_append(s["starts"], s["at"]).alias("starts")),
            lambda s: s["starts"],
        )

    def inside(block: Column, first: Column) -> Column:
        def add(state: Column, piece: Column) -> Column:
            match = F.struct((state["at"] + F.length(piece["gap"])).alias("start"), piece["match"].alias("text"))
            return F.struct((state["at"] + length(piece)).alias("at"), F.array_append(state["found"], match).alias("found"))

        whole = F.filter(block, lambda piece: piece["match"].isNotNull())
        return F.aggregate(whole, F.struct(first.alias("at"), empty.alias("found")), add, lambda state: state["found"])

    found = _named(_named(pieces, blocks), lambda b: F.flatten(F.zip_with(b, block_starts(b), inside)))
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _span(kind: str, start: Column, end: Column) -> Column:
    return F.struct(
        start.cast("bigint").alias("start"),
        F.lit(KINDS.index(kind)).alias("kind_no"),
        end.cast("bigint").alias("end"),
        F.lit(kind).alias("kind"),
    )


def _whole(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda m: _span(kind, m["start"], m["start"] + F.length(m["text"])))


def _weight(count: Column) -> Column:
    """The part that a character seen ``count`` times has in a window's entropy sum."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def _hot_stretch(run: Column, threshold: Column, window: int) -> Column:
    """First and last position covered by windows whose entropy reaches the threshold; null if none does."""
    start = F.struct(
        F.lit(0).alias("at"),
        F.lit("").alias("seen"),
        F.lit(0.0).alias("sum"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )

    def occurrences(inside: Column, char: Column) -> Column:
        return F.length(inside) - F.length(F.replace(inside, char, F.lit("")))

    def slide(state: Column, char: Column) -> Column:
        at = state["at"] + 1
        full = F.length(state["seen"]) == window
        leaving = occurrences(state["seen"], F.substring(state["seen"], 1, 1))
        kept = F.when(full, F.substring(state["seen"], 2, window)).otherwise(state["seen"])
        entering = occurrences(kept, char)
        total = (
            state["sum"]
            + F.when(full, _weight(leaving - 1) - _weight(leaving)).otherwise(F.lit(0.0))
            + _weight(entering + 1)
            - _weight(entering)
        )
        hot = (at >= window) & (F.log2(F.lit(float(window))) - total / window >= threshold)
        return F.struct(
            at.alias("at"),
            F.concat(kept, char).alias("seen"),
            total.alias("sum"),
            F.when(hot, F.coalesce(state["first"], at - window)).otherwise(state["first"]).alias("first"),
            F.when(hot, at).otherwise(state["last"]).alias("last"),
        )

    return F.aggregate(F.split(run, ""), start, slide, lambda s: F.struct(s["first"], s["last"]))


def entropy_spans(text: Column, window: int = WINDOW, allowed: str = ALLOWED) -> Column:
    """Stretches of high entropy in runs that the allow list does not suppress."""
    runs = F.filter(_matches(text, CANDIDATE), lambda m: ~m["text"].rlike(allowed))

    def stretch(m: Column) -> Column:
        threshold = F.when(m["text"].rlike("^[0-9a-fA-F]+$"), F.lit(HEX_ENTROPY)).otherwise(F.lit(MIXED_ENTROPY))
        hot = _hot_stretch(m["text"], threshold, window)
        return F.transform(F.array(hot), lambda h: _span("entropy", m["start"] + h["first"], m["start"] + h["last"]))[0]

    return F.filter(F.transform(runs, stretch), lambda s: s["start"].isNotNull())


def shaped_spans(text: Column) -> Column:
    """Spans of the kinds with a fixed shape, by start, then kind."""
    assigned = F.filter(
        _matches(text, ASSIGNED), lambda m: F.length(F.regexp_extract(m["text"], f"^{ASSIGNED}$", 2)) >= 8
    )
    return F.array_sort(
        F.concat(_whole("assign", assigned), _whole("access", _matches(text, ACCESS)), _whole("hex", _matches(text, HEX)))
    )


def secret_spans(shaped: Column, entropy: Column) -> Column:
    """All spans by start, then kind."""
    return F.array_sort(F.concat(shaped, entropy))
