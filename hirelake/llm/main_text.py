"""Main text of web pages, chosen by a linear-chain conditional random field over their text blocks.

A page is read as a row of leaf blocks: runs of text without a block element
inside.  Features of a block are the elements, classes and roles that enclose
it, and the look of its text.  The field weighs them together with the label of
the block before, and Viterbi decoding picks the best labelling of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import text_or_empty

# Elements that start and end a block; any other element stands inside a line of text.
BLOCK = frozenset(
    "address article aside blockquote body caption center datalist dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section select summary "
    "table tbody td tfoot th thead tr ul".split())
# Elements whose content is no page text.  A head is not among them: its end tag may be left out, and what
# it holds is skipped by itself.
RAW = "iframe|noscript|object|script|style|svg|template|textarea|title"
# Open elements that an opening tag ends, since their own end tags may be left out.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "optgroup": {"option", "optgroup"},
    "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"},
    "tfoot": {"td", "th", "tr", "thead", "tbody"},
}

# Quotes delimit a value only right after "="; a tag that never ends takes the rest of the page, as in browsers.
_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>|<(?P<raw>{RAW})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>{_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*>", re.I | re.S)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(frozen=True, eq=False)
class Element:
    """An open block element; ``known`` holds the features of it and all around it."""

    tag: str
    attributes: str
    parent: Element | None
    known: frozenset[str]


@dataclass(frozen=True)
class Block:
    text: str
    inside: Element | None
    linked: int  # characters inside links and buttons


def _open(tag: str, attributes: str, parent: Element | None) -> Element:
    known = parent.known if parent else frozenset()
    own = {f"in {tag}"}
    for values in _NAMES.findall(attributes):
        own |= {f"named {word.lower().removesuffix('s')}" for word in _WORDS.findall("".join(values))}
    return Element(tag, attributes, parent, known if own <= known else known | own)


def blocks(html: str) -> list[Block]:
    """Leaf blocks in page order, references decoded and white space collapsed; empty ones are left out."""
    found: list[Block] = []
    path: list[Element] = []
    parts: list[str] = []
    links = linked = 0

    def close() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            found.append(Block(text, path[-1] if path else None, linked))
        parts.clear()
        linked = 0

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        if not token["tag"]:
            continue
        tag, ends = token["tag"].lower(), bool(token["end"])
        if tag not in BLOCK:
            if tag in ("a", "button"):
                links = max(0, links - 1) if ends else links + 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        links = 0
        if ends:
            for i in range(len(path) - 1, -1, -1):
                if path[i].tag == tag:
                    del path[i:]
                    break
        elif tag != "hr":
            if path and path[-1].tag == "p":
                path.pop()
            while path and path[-1].tag in CLOSES.get(tag, ()):
                path.pop()
            path.append(_open(tag, token["attrs"], path[-1] if path else None))
    parts.append(html[at:])
    close()
    return found


def features(block: Block) -> list[str]:
    """What the field knows of a block."""
    text, out = block.text, {"any"}
    if block.inside:
        out |= block.inside.known
        out.add(f"is {block.inside.tag}")
    share = block.linked / len(text)
    out.add("links " + ("most" if share > 0.6 else "some" if share > 0.1 else "none"))
    out.add(f"length {min(len(text), 400).bit_length()}")
    if text[-1] in ".!?:\"'":
        out.add("ends a sentence")
    if "©" in text:
        out.add("copyright sign")
    return sorted(out)


# ---------------------------------------------------------------- the field


@dataclass
class Field:
    """Weights per feature and label (0 other, 1 main text), and per pair of neighbouring labels."""

    weights: dict[str, tuple[float, float]]
    steps: np.ndarray

    def decode(self, page: list[Block]) -> list[bool]:
        """Viterbi: the labelling of the whole page with the highest score."""
        if not page:
            return []
        (s00, s01), (s10, s11) = self.steps.tolist()
        score0 = score1 = 0.0
        back = []
        for n, block in enumerate(page):
            own = [self.weights[f] for f in features(block) if f in self.weights]
            if n:
                from0, from1 = score1 + s10 > score0 + s00, score1 + s11 > score0 + s01
                back.append((from0, from1))
                score0, score1 = max(score0 + s00, score1 + s10), max(score0 + s01, score1 + s11)
            score0 += sum(w[0] for w in own)
            score1 += sum(w[1] for w in own)
        label = score1 > score0
        labels = [label]
        for steps in reversed(back):
            label = steps[label]
            labels.append(label)
        return labels[::-1]


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: chances of each label per block, and of each pair of neighbours summed."""
    n = len(scores)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = scores[0]
    for t in range(1, n):
        ahead[t] = scores[t] + np.logaddexp.reduce(ahead[t - 1][:, None] + steps, axis=0)
    for t in range(n - 2, -1, -1):
        behind[t] = np.logaddexp.reduce(steps + (scores[t + 1] + behind[t + 1])[None, :], axis=1)
    total = np.logaddexp.reduce(ahead[-1])
    pairs = np.zeros((2, 2))
    for t in range(1, n):
        pairs += np.exp(ahead[t - 1][:, None] + steps + (scores[t] + behind[t])[None, :] - total)
    return np.exp(ahead + behind - total), pairs


def train(pages: list[tuple[list[Block], list[bool]]], rounds: int = 300, rate: float = 0.3, decay: float = 0.02) -> Field:
    """Fit the field to labelled pages by gradient ascent on their likelihood, with decaying weights."""
    names = sorted({f for page, _ in pages for block in page for f in features(block)})
    index = {name: i for i, name in enumerate(names)}
    data = []
    for page, labels in pages:
        if page:
            x = np.zeros((len(page), len(names)))
            for t, block in enumerate(page):
                x[t, [index[f] for f in features(block)]] = 1
            data.append((x, np.eye(2)[np.array(labels, dtype=int)]))
    w, steps = np.zeros((len(names), 2)), np.zeros((2, 2))
    seen_w, seen_steps = np.full_like(w, 1e-8), np.full_like(steps, 1e-8)
    for _ in range(rounds):
        to_w, to_steps = -decay * w, -decay * steps
        for x, y in data:
            chances, pairs = _expected(x @ w, steps)
            to_w += x.T @ (y - chances)
            to_steps += y[:-1].T @ y[1:] - pairs
        seen_w += to_w ** 2
        seen_steps += to_steps ** 2
        w += rate * to_w / np.sqrt(seen_w)
        steps += rate * to_steps / np.sqrt(seen_steps)
    return Field({name: (float(a), float(b)) for name, (a, b) in zip(names, w)}, steps)


def _is_main(element: Element | None) -> bool:
    """Whether the nearest marked element around a block is marked as main text."""
    while element:
        if "data-main" in element.attributes or "data-other" in element.attributes:
            return "data-main" in element.attributes
        element = element.parent
    return False


def labelled_pages(source: str | None = None) -> list[tuple[list[Block], list[bool]]]:
    """Pages from a file of ``page`` elements, whose main text lies in elements marked ``data-main``.

    Parts of these that are no main text are marked ``data-other``.  Without
    ``source``, the training pages that come with the library.
    """
    source = source or files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    pages = [blocks(page) for page in re.findall(r"<page>(.*?)</page>", source, re.S)]
    return [(page, [_is_main(block.inside) for block in page]) for page in pages]


def extract(pages: DataFrame, field: Field | None = None, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The main text of every page: its main blocks in page order, joined by line breaks.

    One row per input row: ``page_id, url, text, n_chars`` and ``n_blocks``, the
    number of blocks kept.  A NULL or empty page, or one without main text, has
    empty text.  Repeated rows each get their row, an empty table gives none, and
    other columns are ignored.  Without ``field`` one is trained on the library's
    own pages.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or train(labelled_pages()))
    source = pages.select(F.col(id_col).alias("page_id"), "url", text_or_empty(html_col).alias("html"))
    schema = T.StructType([source.schema["page_id"], source.schema["url"], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType()), T.StructField("n_blocks", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = [], []
            for html in batch.column("html"):
                page = blocks(html.as_py())
                main = [b.text for b, keep in zip(page, shared.value.decode(page)) if keep]
                texts.append("\n".join(main))
                kept.append(len(main))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64()), pa.array(kept, pa.int64())], schema.names)

    return source.mapInArrow(run, schema)
