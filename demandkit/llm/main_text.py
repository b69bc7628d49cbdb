"""Extracts the main text of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks, the runs of text between block-level tags.
Each block is described by the tags, classes and ids that enclose it and by
its own text (length, share of links, punctuation). The model, trained on
labelled pages, weighs these features and the change from one block to the
next, and Viterbi decoding labels all blocks of a page together.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.page_examples import MAIN, example_pages

# Elements whose content is never shown as text of the page, or only inside a control.
HIDDEN = ("template", "noscript", "select", "button", "svg", "object")
# The same, but nothing except their end tag ends them. Without one they run to the end of the page.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "iframe")}
TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-z][^\s/>]*+)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*'|))*+)>|<[/!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# A new block of these ends an open one of the same kind or an open paragraph.
CLOSES = {"li": ("li", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p"), "dt": ("dd", "dt", "p"), "dd": ("dd", "dt", "p")}
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A leaf block: its text and its features."""

    text: str
    features: tuple[str, ...]


def _described(text: str, linked: int) -> tuple[str, ...]:
    share = linked / len(text)
    return (
        f"length {min(len(text).bit_length(), 9)}",
        "links " + ("none" if not linked else "few" if share < 0.3 else "many" if share < 0.8 else "all"),
        "sentence" if text[-1] in ".!?:;\"'”»" else "fragment",
        "copyright" if "©" in text else "plain",
    )


def _markup(page: str) -> list[tuple[int, int, str, str, str]]:
    """What is no text in ``page``: start, end, and of tags the slash of end tags, the name and the attributes.

    A hidden element is one piece without a name. One that is never closed hides nothing but its tag.
    """
    found: list[tuple[int, int, str, str, str]] = []
    # Where in ``found`` the open hidden elements start.
    opened: dict[str, list[int]] = {name: [] for name in HIDDEN}
    at = 0
    while token := TOKEN.search(page, at):
        start, at = token.span()
        slash, name, attributes = token[1] or "", (token[2] or "").lower(), token[3] or ""
        # Only drawings and what is in them can be closed by their own tag.
        closed = attributes.endswith("/") and (name == "svg" or bool(opened["svg"]))
        if name in RAW and not slash and not closed:
            end = RAW[name].search(page, at)
            at = end.end() if end else len(page)
            name = ""
        elif name in opened and slash and opened[name]:
            first = opened[name][-1]
            start = found[first][0]
            del found[first:]
            for places in opened.values():
                while places and places[-1] >= first:
                    places.pop()
            slash = name = ""
        elif name in opened and not slash and not closed:
            if name in ("button", "select"):
                # These cannot be nested, so an open one was never closed.
                opened[name].clear()
            opened[name].append(len(found))
        found.append((start, at, slash, name, attributes))
    return found


def leaf_blocks(page: str) -> list[Block]:
    """The leaf blocks of ``page`` in order, references decoded and white space turned into single spaces."""
    blocks: list[Block] = []
    # Open blocks with the features of all that encloses them.
    stack: list[tuple[str, tuple[str, ...]]] = [("", ())]
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, stack[-1][1] + (f"tag {stack[-1][0]}", *_described(text, linked))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * in_link

    for start, end, slash, name, attributes in _markup(page):
        if start > at:
            add(page[at:start])
        at = end
        if name == "a":
            in_link = not slash
        elif name == "br":
            add(" ")
        elif name in BLOCKS:
            flush()
            if slash:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
                if depth:
                    del stack[depth:]
            else:
                while stack[-1][0] in CLOSES.get(name, ("p",)):
                    stack.pop()
                if name != "hr":
                    words = {w for found in NAMES.findall(attributes) for w in NAME_PART.findall(found.lower())} if attributes else ()
                    own = [f"in {name}", *(f"named {w}" for w in words)]
                    above = stack[-1][1]
                    stack.append((name, above + tuple(f for f in own if f not in above)))
    add(page[at:])
    flush()
    return blocks


@dataclass
class BlockModel:
    """Weights of a two-label chain: per feature (other, main), and from label to label."""

    weights: dict[str, tuple[float, float]]
    changes: list[list[float]]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """Which blocks are main text, by the likeliest labels of the whole chain."""
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            a = b = 0.0
            for feature in block.features:
                if feature in self.weights:
                    x, y = self.weights[feature]
                    a, b = a + x, b + y
            if i:
                (oo, om), (mo, mm) = self.changes
                back.append((main + mo > other + oo, main + mm > other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            other, main = other + a, main + b
        labels = [main > other] if blocks else []
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1]


def fit_blocks(pages: list[tuple[list[Block], list[bool]]], rounds: int = 150, decay: float = 0.002) -> BlockModel:
    """A model fitted to labelled pages by gradient ascent on the conditional likelihood of their labels."""
    pages = [p for p in pages if p[0]]
    names = {f: i for i, f in enumerate(sorted({f for blocks, _ in pages for b in blocks for f in b.features}))}
    longest = max(len(blocks) for blocks, _ in pages)
    x = np.zeros((len(pages), longest, len(names)), dtype=np.float32)
    y = np.zeros((len(pages), longest, 2))
    for p, (blocks, labels) in enumerate(pages):
        for t, (block, label) in enumerate(zip(blocks, labels)):
            x[p, t, [names[f] for f in block.features]] = 1
            y[p, t, int(label)] = 1
    real = y.sum(axis=2, keepdims=True)
    flat = x.reshape(-1, len(names))
    n = real.sum()
    joint_seen = np.einsum("pti,ptj->ij", y[:, :-1], y[:, 1:])
    params = [np.zeros((len(names), 2)), np.zeros((2, 2))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    for step in range(1, rounds + 1):
        weights, changes = params
        # Scores of padding are even, so it passes messages on without changing them much.
        score = np.exp((flat @ weights).reshape(y.shape) * real)
        move = np.exp(changes)
        ahead, behind = np.zeros_like(y), np.ones_like(y)
        ahead[:, 0] = score[:, 0] / score[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            now = (ahead[:, t - 1] @ move) * score[:, t]
            ahead[:, t] = now / now.sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            after = (behind[:, t + 1] * score[:, t + 1]) @ move.T
            after = after / after.sum(axis=1, keepdims=True)
            behind[:, t] = np.where(real[:, t + 1] > 0, after, 1.0)
        chance = ahead * behind
        chance = chance / chance.sum(axis=2, keepdims=True) * real
        pairs = ahead[:, :-1, :, None] * move * (score * behind)[:, 1:, None, :]
        pairs = pairs / pairs.sum(axis=(2, 3), keepdims=True) * real[:, 1:, :, None]
        slopes = [flat.T @ (y - chance).reshape(-1, 2) / n - decay * weights, (joint_seen - pairs.sum(axis=(0, 1))) / n]
        for param, slope, (mean, square) in zip(params, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            param += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights, changes = params
    return BlockModel({f: (float(weights[i, 0]), float(weights[i, 1])) for f, i in names.items()}, changes.tolist())


def labelled_blocks(page: str) -> tuple[list[Block], list[bool]]:
    """Blocks and labels of a page whose texts carry marks (see ``page_examples``)."""
    blocks = leaf_blocks(page)
    labels = [MAIN in b.text for b in blocks]
    return blocks, labels


def default_model() -> BlockModel:
    """The model fitted to the labelled example pages."""
    return fit_blocks([labelled_blocks(page) for page in example_pages()])


def main_text(page: str | None, model: BlockModel) -> str:
    """Main-text blocks of ``page``, joined by blank lines; empty for null."""
    blocks = leaf_blocks(page or "")
    return "\n\n".join(b.text for b, main in zip(blocks, model.decode(blocks)) if main)


def extract_main_text(pages: DataFrame, model: BlockModel | None = None) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    Null, empty and text-free pages give an empty text. Every page is read
    alone and whole, so repeated rows get equal texts. Extra columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    @F.pandas_udf("string")
    def extract(found: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, shared.value) for page in found], dtype="object")

    rows = pages.select("page_id", "url", extract("html").alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("bigint"))
