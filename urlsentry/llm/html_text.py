"""Main text of web pages.

A page is read as a flat list of text blocks, parted by the tags that start a
new line.  Each block is described by its words and the share of them inside
links, by the same of its neighbours, and by what its enclosing tags say.  A
decision tree, grown from a small table of labelled blocks, picks the blocks
of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlsentry.llm.common import text_steps

#: The start of a tag and the rest of one, in which quoted values may hold anything.
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)")
TAG_REST = re.compile(r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>")
#: Elements whose content isn't text.
RAW = set("script style noscript template svg iframe textarea select title".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no article text, and words in a class, id or role that say so.
ASIDE = set("nav header footer aside form button menu dialog".split())
#: Share of the page's main text from which an element is taken for a wrapper of the article: where only part of a
#: name says aside, as in has-sidebar, or the element is a form; and where the element itself is named so.
WRAPS, NAMED_WRAPS = 0.5, 0.9
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|masthead|side-?bar|aside|related|"
    r"comments?|respond|replies|disqus|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|search|share|social|widget)(?:$|[\s_-])", re.I)
#: Of these, words that a name may also hold for another reason, as in market-share: what the block itself is like decides.
VAGUE = re.compile(r"(?:^|[\s_-])(?:alert|notice|related|search|share|social|sponsor\w*|widget)(?=$|[\s_-])", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
BODY = set("article main".split())

#: What a block is described by: words, link density, both of the block before and after, and its place:
#: 0 beside the article by a clear name, 1 by a vague one, 2 neither beside nor in an article element, 3 in one.
FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place")
#: Blocks labelled by hand: 1 for article text.
LABELLED = [
    # article paragraphs, headings and list items, long and short, linked or not, in an article element
    ((80, 0.0, 60, 0.0, 90, 0.0, 3), 1), ((45, 0.1, 8, 0.0, 70, 0.0, 3), 1), ((3, 0.0, 50, 0.0, 40, 0.0, 3), 1),
    ((1, 0.0, 30, 0.0, 0, 0.0, 3), 1), ((7, 0.0, 9, 0.0, 60, 0.0, 3), 1), ((12, 0.5, 40, 0.0, 35, 0.0, 3), 1),
    ((2, 0.0, 1, 1.0, 3, 0.0, 3), 1), ((5, 0.0, 0, 0.0, 0, 0.0, 3), 1), ((60, 0.0, 50, 0.0, 3, 1.0, 3), 1),
    ((4, 1.0, 0, 0.0, 60, 0.0, 3), 1), ((6, 1.0, 2, 1.0, 45, 0.0, 3), 1), ((9, 1.0, 50, 0.0, 40, 0.0, 3), 1),
    ((2, 1.0, 60, 0.0, 2, 1.0, 3), 1), ((3, 1.0, 4, 1.0, 3, 1.0, 3), 1), ((2, 1.0, 3, 1.0, 0, 0.0, 3), 1),
    ((7, 1.0, 27, 0.0, 1, 1.0, 3), 1), ((15, 1.0, 80, 0.0, 12, 1.0, 3), 1), ((1, 1.0, 7, 1.0, 1, 1.0, 3), 1),
    ((10, 1.0, 0, 0.0, 0, 0.0, 3), 1), ((1, 1.0, 1, 1.0, 27, 0.0, 3), 1), ((5, 1.0, 3, 0.0, 2, 0.0, 3), 1),
    # the same on pages without one
    ((75, 0.0, 60, 0.0, 4, 1.0, 2), 1), ((22, 0.1, 2, 1.0, 2, 1.0, 2), 1), ((11, 0.0, 90, 0.0, 1, 1.0, 2), 1),
    ((3, 0.0, 5, 0.0, 60, 0.0, 2), 1), ((4, 0.0, 0, 0.0, 45, 0.0, 2), 1), ((2, 0.0, 2, 1.0, 30, 0.0, 2), 1),
    ((70, 0.0, 55, 0.0, 65, 0.1, 2), 1), ((20, 0.0, 60, 0.0, 45, 0.0, 2), 1), ((6, 0.0, 2, 1.0, 55, 0.0, 2), 1),
    ((30, 0.0, 0, 0.0, 0, 0.0, 2), 1), ((14, 0.2, 40, 0.0, 20, 0.0, 2), 1), ((4, 0.0, 35, 0.0, 30, 0.0, 2), 1),
    ((5, 0.0, 60, 0.0, 0, 0.0, 2), 1), ((2, 0.0, 30, 0.0, 3, 0.0, 2), 1), ((2, 0.0, 4, 0.0, 0, 0.0, 2), 1),
    ((2, 0.0, 0, 0.0, 0, 0.0, 2), 1), ((3, 0.0, 12, 0.0, 2, 1.0, 2), 1), ((4, 1.0, 0, 0.0, 60, 0.0, 2), 1),
    ((7, 1.0, 50, 0.0, 45, 0.0, 2), 1),
    # menus, link lists and tag lines
    ((1, 1.0, 1, 1.0, 1, 1.0, 0), 0), ((2, 1.0, 0, 0.0, 1, 1.0, 0), 0), ((3, 1.0, 2, 1.0, 2, 1.0, 2), 0),
    ((8, 1.0, 6, 1.0, 7, 1.0, 2), 0), ((5, 0.9, 40, 0.0, 6, 1.0, 2), 0), ((12, 0.8, 9, 0.9, 3, 1.0, 2), 0),
    ((2, 1.0, 0, 0.0, 2, 1.0, 2), 0), ((2, 1.0, 2, 1.0, 0, 0.0, 2), 0), ((1, 1.0, 2, 1.0, 40, 0.0, 2), 0),
    ((3, 0.0, 2, 1.0, 2, 1.0, 2), 0), ((2, 0.0, 1, 1.0, 1, 1.0, 2), 0),
    # headers, footers, notices, adverts, forms and comments
    ((9, 0.0, 1, 1.0, 8, 0.0, 0), 0), ((15, 0.0, 60, 0.0, 0, 0.0, 0), 0), ((60, 0.0, 40, 0.0, 55, 0.0, 0), 0),
    ((35, 0.1, 3, 0.0, 20, 0.0, 0), 0), ((4, 0.0, 5, 0.0, 50, 0.0, 0), 0), ((80, 0.0, 70, 0.0, 4, 0.0, 0), 0),
    # elements with vague names: prose and its headings against links, buttons and short notes
    ((40, 0.0, 3, 0.0, 50, 0.0, 1), 1), ((3, 0.0, 60, 0.0, 40, 0.0, 1), 1), ((25, 0.1, 50, 0.0, 60, 0.0, 1), 1),
    ((2, 0.0, 50, 0.0, 35, 0.0, 1), 1), ((30, 0.0, 2, 0.0, 4, 1.0, 1), 1),
    ((2, 0.0, 27, 0.0, 27, 0.0, 1), 1), ((2, 0.0, 1, 1.0, 27, 0.0, 1), 1), ((4, 0.0, 2, 1.0, 60, 0.0, 1), 1),
    ((1, 1.0, 60, 0.0, 1, 1.0, 1), 0), ((5, 1.0, 2, 0.0, 6, 1.0, 1), 0), ((2, 0.0, 60, 0.0, 4, 1.0, 1), 0),
    ((1, 0.0, 50, 0.0, 1, 0.0, 1), 0), ((3, 0.0, 40, 0.0, 2, 0.0, 1), 0), ((4, 1.0, 3, 0.0, 40, 0.0, 1), 0),
    ((6, 0.0, 1, 0.0, 0, 0.0, 1), 0), ((4, 0.0, 70, 0.0, 0, 0.0, 1), 0),
]


def grow(rows: np.ndarray, labels: np.ndarray, least: int = 1) -> tuple | int:
    """A decision tree by Gini impurity: (feature, threshold, tree up to it, tree above it), or a class."""
    if labels.min() == labels.max() or len(labels) < 2 * least:
        return int(2 * labels.sum() > len(labels))
    best = None
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for t in (values[1:] + values[:-1]) / 2:
            low = rows[:, f] <= t
            cost = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[low], labels[~low]))
            if best is None or cost < best[0] - 1e-9:
                best = (cost, f, float(t), low)
    if best is None:
        return int(2 * labels.sum() > len(labels))
    _, f, t, low = best
    return f, t, grow(rows[low], labels[low], least), grow(rows[~low], labels[~low], least)


@lru_cache(maxsize=1)
def block_tree() -> tuple:
    return grow(np.array([x for x, _ in LABELLED], float), np.array([y for _, y in LABELLED]))


def says_aside(name: str, attributes: str) -> int:
    """0 if nothing says that an element lies beside the article, 1 if part of a name does, 2 if a whole name does, 3 if a vague part does."""
    if name in ASIDE and name != "form" or HIDDEN.search(attributes):
        return 2
    if attributes and name not in ("body", "html"):
        names = " ".join("".join(m) for m in NAMED.findall(attributes))
        if ASIDE_WORDS.search(names):
            if any(ASIDE_WORDS.fullmatch(x) for x in names.split()):
                return 2
            return 1 if ASIDE_WORDS.search(VAGUE.sub(" - ", names)) else 3
    return int(name == "form")


def beside(found: list[tuple[str, int, int, int, bool]], named: list[list[int]]) -> list[int]:
    """Whether each of ``named`` lies beside the article, 1 if only a vague name says so, else 2; the last value, 0, is for text in none.

    ``named`` gives what the name of an element says, the number of the one
    around it or -1, and whether it holds an article element.
    An element that holds most of the main text wraps the article, whatever its
    name.  Main text is what lies in article elements, or anywhere if there are
    none, outside links.  A long list of comments may outweigh the article, so
    an element that is itself named so must hold an article element, and nearly
    all of the main text.
    """
    main = [(words - linked, k) for _, words, linked, k, body in found if body]
    if not any(words for words, _ in main):
        main = [(words - linked, k) for _, words, linked, k, _ in found]
    total = sum(words for words, _ in main)
    held = [0] * (len(named) + 1)  # the last, -1, is the page
    for words, k in main:
        held[k] += words
    for k in range(len(named) - 1, -1, -1):
        _, around, body = named[k]
        held[around] += held[k]
        if body and around >= 0:
            named[around][2] = True
    apart = [0] * (len(named) + 1)
    for k, (says, around, body) in enumerate(named):
        own = held[k] <= (NAMED_WRAPS if says == 2 else WRAPS) * total or says == 2 and not body
        apart[k] = max(apart[around], own * (1 if says == 3 else 2))
    return apart


def markup(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Markup in page order, read once: start, end, name of the tag (empty for anything else), whether it ends an element, attributes."""
    at = 0
    while (start := page.find("<", at)) >= 0:
        found = TAG.match(page, start)
        if found:
            rest = TAG_REST.match(page, found.end())
            # with a quote left open, the tag ends at the next sign that could end it
            end = rest.end() if rest else page.find(">", found.end()) + 1
            if not end:
                return
            name, attributes = found[2].lower(), page[found.end():end - 1]
            if name in RAW and not found[1]:
                if not (name == "svg" and attributes.endswith("/")):
                    closing = re.compile(rf"</{name}\s*+>", re.I).search(page, end)
                    end = closing.end() if closing else len(page)
                yield start, end, "", False, ""
            else:
                yield start, end, name, bool(found[1]), attributes
        elif page.startswith(("<!", "<?"), start):
            sign = "-->" if page.startswith("<!--", start) else ">"
            end = page.find(sign, start + 2) + len(sign)
            if end < len(sign):
                end = len(page)
            yield start, end, "", False, ""
        else:
            end = start + 1
        at = end


def blocks(page: str) -> list[tuple[str, int, int, int]]:
    """Text blocks in page order: text, words, words in links and place."""
    found, text, open_tags, open_names = [], [], [], Counter()
    named, inside = [], -1
    body = links = 0
    linked = at = 0

    def close() -> None:
        nonlocal linked
        words = unescape("".join(text)).split()
        if words:
            found.append((" ".join(words), len(words), min(linked, len(words)), inside, body > 0))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        if part:
            text.append(part)
            if links:
                linked += len(part.split())

    for start, end, name, ends, attributes in markup(page):
        add(page[at:start])
        at = end
        if not name:
            continue
        if name not in INLINE:
            close()
        if name in VOID:
            continue
        if not ends:
            state = (name, inside, name in BODY, name == "a")
            open_tags.append(state)
            open_names[name] += 1
            if says := says_aside(name, attributes):
                named.append([says, inside, False])
                inside = len(named) - 1
            if name in BODY and inside >= 0:
                named[inside][2] = True
            body, links = body + state[2], links + state[3]
        elif open_names[name]:
            # an end tag also ends what was left open inside its element
            ended = ""
            while ended != name:
                ended, inside, was_body, was_link = open_tags.pop()
                open_names[ended] -= 1
                body, links = body - was_body, links - was_link
    add(page[at:])
    close()
    apart = beside(found, named)
    return [(text, words, linked, 2 - apart[k] if apart[k] else 2 + body) for text, words, linked, k, body in found]


def main_text(page: str) -> str:
    """The blocks that the tree takes for article text, joined by line feeds."""
    found = blocks(page)
    tree, kept = block_tree(), []
    sizes = [(0, 0.0), *((words, linked / words) for _, words, linked, _ in found), (0, 0.0)]
    for k, (text, _, _, place) in enumerate(found, 1):
        row, node = (*sizes[k], *sizes[k - 1], *sizes[k + 1], place), tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url``, text and n_chars (code points) of every page.

    A page that is null, empty or without article text has an empty text.
    White space inside a block becomes one space; nothing else is cut.
    Repeated rows are all returned; other columns are left out.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches, "html"):
            texts = [main_text(x) for x in step["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([step["key"], step["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["key", "url", "text", "n_chars"])

    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), F.col(html).alias("html"))
    found = rows.mapInArrow(extract, f"key {rows.schema['key'].dataType.simpleString()}, url string, text string, n_chars long")
    return found.select(F.col("key").alias(key), F.col("url").alias(url), "text", "n_chars")
