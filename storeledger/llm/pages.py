"""Take the main text out of web pages with a probabilistic model of their element tree.

Every block element of a page is main text, other text or a frame around main
text.  Its tag, names, links and length speak for one of them, and so does its
parent: what lies within main text mostly is main text.  Messages passed up and then down the tree (sum-product) give
the exact probability for each element given the whole page.  All counts behind
the model come from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.batches import bound_batches
from storeledger.llm.labelled_pages import PAGES

# Comments, tags and declarations.  As in browsers, quotes count only where an attribute's value
# begins, and what is left open goes on to the end of the page, so nothing is read twice.
TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/>]*+)
      ((?: [\s/]++ | [^\s/>][^\s/>=]*+ (?: \s*+=\s*+ (?: "[^"]*+(?:"|\Z) | '[^']*+(?:'|\Z) | [^\s>"'][^\s>]*+ )? )? )*+)
      (?:>|\Z)
    | <[!?][^>]*+(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
NAME = re.compile(r"[a-z]+")
# Text of these is not shown, or is no running text.
HIDDEN = {"script", "style", "title", "textarea", "template", "noscript", "iframe", "svg", "select", "option", "button", "head"}
# Anything else ends an open head, as pages may leave out </head>.
IN_HEAD = {"base", "basefont", "bgsound", "html", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "img", "wbr", "input"}
SECTIONS = {"main", "article", "nav", "header", "footer", "aside", "form"}
# An opening tag ends an open element of these kinds, unless one of the second set lies between.
CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


def scaled(x: float, y: float, z: float) -> tuple[float, float, float]:
    """Three likelihoods over their largest, none so small that it would vanish."""
    most = max(x, y, z)
    return max(x / most, 1e-60), max(y / most, 1e-60), max(z / most, 1e-60)


class Page:
    """The block elements of a page, parents first, and its text blocks in order."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents, self.attributes = ["body"], [-1], [""]
        self.blocks: list[tuple[int, str]] = []
        self.linked = [0]
        self.chars = [0]
        self._read(source)

    def _read(self, source: str) -> None:
        open_, held, links, at = [0], [], 0, 0
        tags, lower = self.tags, None

        def end_head() -> None:
            if tags[open_[-1]] == "head":
                end_block()
                open_.pop()

        def text(piece: str) -> None:
            if piece:
                if not piece.isspace():
                    end_head()
                held.append(piece)
                n = len(piece)
                self.chars[open_[-1]] += n
                if links:
                    self.linked[open_[-1]] += n

        def end_block() -> None:
            if held:
                joined = " ".join(html.unescape("".join(held)).split())
                held.clear()
                if joined:
                    self.blocks.append((open_[-1], joined))

        while match := TOKEN.search(source, at):
            text(source[at:match.start()])
            at = match.end()
            if match[2] is None:
                continue
            closing, tag = match[1], match[2].lower()
            if not closing and tag not in IN_HEAD:
                end_head()
            if tag in INLINE:
                if tag == "a":
                    links = 0 if closing else 1
                continue
            if tag == "br":
                held.append(" ")
                continue
            if closing:
                for depth in range(len(open_) - 1, 0, -1):
                    if tags[open_[depth]] == tag:
                        end_block()
                        del open_[depth:]
                        links = 0
                        break
                continue
            end_block()
            links = 0
            if tag in VOID or tag in ("html", "body"):
                continue
            if tag in RAW:
                lower = source.lower() if lower is None else lower
                end = lower.find(f"</{tag}", at)
                at = len(source) if end < 0 else end
            if tags[open_[-1]] == "p":
                open_.pop()
            if tag in CLOSES:
                ended, within = CLOSES[tag]
                for depth in range(len(open_) - 1, 0, -1):
                    if tags[open_[depth]] in within:
                        break
                    if tags[open_[depth]] in ended:
                        del open_[depth:]
                        break
            self.parents.append(open_[-1])
            open_.append(len(tags))
            tags.append(tag)
            self.attributes.append(match[3])
            self.linked.append(0)
            self.chars.append(0)
        text(source[at:])
        end_block()

    def shares(self) -> list[float]:
        """The share of the page's shown text that lies in each element."""
        below = [0 if tag in HIDDEN else n for tag, n in zip(self.tags, self.chars)]
        for i in range(len(below) - 1, 0, -1):
            below[self.parents[i]] += below[i]
        return [n / (below[0] or 1) for n in below]

    def hidden(self) -> list[bool]:
        out = [False]
        for tag, parent in zip(self.tags[1:], self.parents[1:]):
            out.append(out[parent] or tag in HIDDEN)
        return out


@lru_cache(maxsize=1 << 14)
def name_features(tag: str, attributes: str) -> tuple[str, ...]:
    """The words in an element's classes, id and role; a telling tag counts as such a word."""
    names = {n for m in NAMES.finditer(attributes) for n in NAME.findall(m[1].lower())}
    if tag in SECTIONS:
        names.add(tag)
    return tuple(sorted(names))


def text_features(tag: str, chars: int, linked: int, share: float) -> tuple[str, ...]:
    """The tag, told apart by whether it holds text itself and whether that is mostly links.

    With text comes its length, without it the share of the page's text that
    lies below the element.
    """
    if not chars:
        return (f"<{tag}>", f"share {min(2, int(5 * share))}")
    return (f"<{tag}> {'links' if 2 * linked > chars else 'text'}", f"length {min(3, chars.bit_length() // 3)}")


FRAME, MAIN, OTHER = range(3)
#: Main text is kept from this probability on; losing some is worse than keeping a stray line.
LEAST_MAIN = 0.3


def labelled_states(page: Page) -> list[int]:
    """The states of a labelled page's elements: main text, other text, or the frame around main text."""
    states = [FRAME]
    for parent, attributes in zip(page.parents[1:], page.attributes[1:]):
        marks = re.sub(r"\"[^\"]*\"", "", attributes).split()
        states.append(MAIN if "main" in marks else OTHER if "other" in marks or not states[parent] else states[parent])
    for i in range(len(states) - 1, 0, -1):
        parent = page.parents[i]
        if states[i] != OTHER and states[parent] == OTHER:
            states[parent] = FRAME
    return states


class ContentModel:
    """Probabilities of an element's features given its state, and of its state given its parent's."""

    def __init__(self, pages: list[str], smoothing: float = 0.2) -> None:
        counts, totals, moves = [Counter() for _ in range(3)], np.zeros(3), np.full((3, 3), smoothing)
        for source in pages:
            page = Page(source)
            states, shares = labelled_states(page), page.shares()
            for i in range(1, len(states)):
                attributes = page.attributes[i].replace(" main", "").replace(" other", "")
                moves[states[page.parents[i]], states[i]] += 1
                totals[states[i]] += 1
                counts[states[i]].update(name_features(page.tags[i], attributes))
                counts[states[i]].update(text_features(page.tags[i], page.chars[i], page.linked[i], shares[i]))
        self.moves = (moves / moves.sum(axis=1, keepdims=True)).tolist()
        self.likelihood = {
            f: tuple((counts[s][f] + smoothing) / (totals[s] + 2 * smoothing) for s in range(3))
            for f in set().union(*counts)}

    def marginals(self, page: Page) -> list[float]:
        """The probability of each element to be main text, given the whole page."""
        n, moves, known, shares = len(page.tags), self.moves, self.likelihood, page.shares()
        below = [(1.0, 0.0, 0.0)]  # the page itself is a frame
        for i in range(1, n):
            x = y = z = 1.0
            for f in (*name_features(page.tags[i], page.attributes[i]), *text_features(page.tags[i], page.chars[i], page.linked[i], shares[i])):
                if f in known:
                    a, b, c = known[f]
                    x, y, z = x * a, y * b, z * c
            below.append(scaled(x, y, z))
        # Upward: what an element's subtree says about the state of its parent.
        sent = below[:]
        for i in range(n - 1, 0, -1):
            x, y, z = below[i]
            sent[i] = scaled(*(a * x + b * y + c * z for a, b, c in moves))
            below[page.parents[i]] = scaled(*(p * q for p, q in zip(below[page.parents[i]], sent[i])))
        # Downward: what all the rest of the page says about an element.
        above, found = [(1.0, 1.0, 1.0)] * n, [0.0] * n
        for i in range(1, n):
            parent = page.parents[i]
            rest = [u * v / w for u, v, w in zip(above[parent], below[parent], sent[i])]
            above[i] = scaled(*(sum(rest[p] * moves[p][s] for p in range(3)) for s in range(3)))
            x, y, z = (u * v for u, v in zip(above[i], below[i]))
            found[i] = y / (x + y + z)
        return found

    def main_text(self, source: str | None) -> str:
        """The blocks of main text, joined by an empty line; empty for a null or empty page."""
        if not source:
            return ""
        page = Page(source)
        likely, hidden = self.marginals(page), page.hidden()
        return "\n\n".join(text for i, text in page.blocks if likely[i] >= LEAST_MAIN and not hidden[i])


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text",
                      labelled: list[str] | None = None) -> DataFrame:
    """``pages`` without their html, with the main text and its length in code points (n_chars).

    One row for each row of ``pages``, repeated ones too; a null or empty page has an empty text.

    ``labelled`` are pages to learn from, marked like those of
    ``labelled_pages``.  Equally named columns are replaced.
    """
    bound_batches(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html_col, text_col, "n_chars")]
    shared = pages.sparkSession.sparkContext.broadcast(ContentModel(labelled or PAGES))
    wanted = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{html_col}`"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(x) for x in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*kept, text_col, "n_chars"])

    schema = pages.select(*[F.col(f"`{c}`") for c in kept], F.lit("").alias(text_col),
                          F.lit(0).cast("long").alias("n_chars")).schema
    return wanted.mapInArrow(extract, schema)
