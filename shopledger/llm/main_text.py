"""Extract the main text of web pages.

A page becomes a flat list of text blocks. Each block is described by its word
count and link density, those of its neighbours, whether it is a heading, and
whether it stands in an article (1), in page furniture such as menus, notices,
adverts, forms and reader comments (0), or in neither (0.5). A decision tree
trained on the labelled blocks of ``main_text.csv`` tells which blocks are main text.

An article inside a form, a sidebar or the like is an article all the same. One
inside a menu, an aside or reader comments is a teaser or a comment, and nothing
inside a hidden element is shown.

Character references are decoded and white space inside a block becomes one
blank. Defined cases: a null or empty page, and one without main text, gives an
empty text; unclosed tags end with the element around them; a repeated page gives
its text again.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from html import unescape
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopledger.llm import decision_tree

# A comment, an element whose content is never text, a tag, or a declaration.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|title|object|select)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++)))?+")
_NOT_SHOWN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
# Starts and ends of forms, and what stands in a page but not in a form that is filled in.
_FORM_PARTS = re.compile(r"<(?:(/?)form|article|aside|footer|h1|header|main|nav)\b", re.I)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset("article main".split())
FURNITURE = frozenset("nav footer aside form dialog menu button".split())
# Words that mark page furniture in any class, id or role, as in "reader-comments", unless one of WRAPPERS stands beside them.
ALWAYS_FURNITURE = frozenset(
    "advert advertisement adverts breadcrumb breadcrumbs comments disqus footer gdpr masthead navbar newsletter sidebar".split()
)
WRAPPERS = frozenset("has hide layout no not with without".split())
# Words that mark it only alone, or joined with each other and with PARTS, as in "cookie-banner" but not in "related-work".
FURNITURE_NAMES = ALWAYS_FURNITURE | frozenset(
    "ad ads alert banner comment consent contentinfo cookie cookies form login menu modal nav navigation notice notices "
    "popup promo promotion related replies reply respond search share sharing signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
PARTS = frozenset(
    "area bar block body bottom box button buttons container global group heading icons info inner item items law left "
    "link links list main message mobile page policy post primary right secondary section site slot text title top unit "
    "user wrap wrapper".split()
)
# A header is furniture if it is named as that of the whole site; others head an article.
WHOLE_SITE = frozenset("global site top".split())
# Furniture whose articles are teasers or reader comments.
LISTINGS = (FURNITURE - {"form"}) | frozenset("comment comments disqus navigation related replies reply respond".split())

Block = tuple[str, float, bool, float]  # text, share of words in links, heading, place


# Place of an element, and whether articles inside it keep that place.
Place = tuple[float, bool]


def _attributes(raw: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(raw):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _furniture_names(tag: str, attributes: dict[str, str]) -> set[str]:
    """The furniture words of classes, ids and roles that name furniture as a whole. Ids of headings are link targets."""
    found = set()
    read = ("class", "role") if re.fullmatch("h[1-6]", tag) else ("class", "id", "role")
    for token in " ".join(attributes.get(a, "") for a in read).split():
        words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", token)}
        if words <= FURNITURE_NAMES | PARTS:
            found |= words & FURNITURE_NAMES
        elif not words & WRAPPERS:
            found |= words & ALWAYS_FURNITURE
        if "header" in words and words & WHOLE_SITE:
            found.add("header")
    return found


def _hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden", "").strip().lower() == "true"
        or bool(_NOT_SHOWN.search(attributes.get("style", "")))
    )


def _place(tag: str, raw: str, around: Place, holds_page: bool) -> Place:
    # Scripts show a body that starts hidden.
    if tag in ("html", "body"):
        return around
    attributes = _attributes(raw)
    if _hidden(attributes):
        return 0.0, True
    if holds_page:
        return around
    place, kept = around
    if tag in ARTICLE:
        return around if kept else (1.0, False)
    names = _furniture_names(tag, attributes)
    if tag in FURNITURE or (tag == "header" and place != 1) or names:
        return 0.0, kept or tag in LISTINGS or bool(names & LISTINGS)
    return around


def _page_forms(page: str) -> set[int]:
    """Where forms start that hold a page or a large part of it."""
    found: set[int] = set()
    started: list[int] = []
    for m in _FORM_PARTS.finditer(page):
        if m[1]:
            started = []
        elif m[1] is not None:
            started.append(m.start())
        else:
            found.update(started)
            started = []
    return found


def blocks(page: str) -> Iterator[Block]:
    """Text blocks in page order."""
    open_tags: list[tuple[str, Place]] = [("", (0.5, False))]
    page_forms = _page_forms(page)
    chunks: list[str] = []
    linked = in_link = 0
    done = 0

    def block() -> Iterator[Block]:
        nonlocal chunks, linked
        words = "".join(chunks).split()
        if words:
            heading = any(re.fullmatch("h[1-6]", tag) for tag, _ in open_tags[-2:])
            yield " ".join(words), min(1.0, linked / len(words)), heading, open_tags[-1][1][0]
        chunks, linked = [], 0

    def text(raw: str) -> None:
        nonlocal linked
        if raw:
            chunks.append(unescape(raw))
            if in_link:
                linked += len(chunks[-1].split())

    for m in _MARKUP.finditer(page):
        text(page[done : m.start()])
        done = m.end()
        tag, closing = (m[3] or "").lower(), bool(m[2])
        if tag == "br":
            chunks.append(" ")
        elif tag == "a":
            in_link = not closing
        elif tag and tag not in INLINE:
            yield from block()
            in_link = False
            if closing:
                at = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), None)
                del open_tags[at if at else len(open_tags) :]
            elif tag not in VOID:
                if open_tags[-1][0] == "p" or (tag == "li" and open_tags[-1][0] == "li"):
                    open_tags.pop()
                open_tags.append((tag, _place(tag, m[4], open_tags[-1][1], m.start() in page_forms)))
    text(page[done:])
    yield from block()


def trained_tree() -> decision_tree.Node:
    with (Path(__file__).parent / "main_text.csv").open(newline="") as table:
        rows = np.array([[float(v) for v in row.values()] for row in csv.DictReader(table)])
    return decision_tree.grow(rows[:, :-1], rows[:, -1])


def extract(page: str, tree: decision_tree.Node) -> str:
    found = list(blocks(page))
    sizes = [(0, 0.0), *((text.count(" ") + 1, links) for text, links, _, _ in found), (0, 0.0)]
    return "\n".join(
        text
        for at, (text, _, heading, place) in enumerate(found, 1)
        if decision_tree.score(tree, (*sizes[at], *sizes[at - 1], *sizes[at + 1], heading, place)) >= 0.5
    )


def main_text(html: Column) -> Column:
    """The main text of a page, one line for each block."""
    tree = trained_tree()

    def extract_all(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array([extract(p or "", tree) for p in batch.to_pylist()], type=pa.string())

    return F.arrow_udf(extract_all, "string")(html)
