"""Extract the main text of web pages with a linear-chain conditional random field.

A page is read as its sequence of leaf blocks: stretches of text that no block-level tag
interrupts. Each block has features of its ancestors (tags, words of their class and id)
and of its text. The field labels blocks as main text or not, with weights for labels of
neighbours, and Viterbi decoding finds the best sequence. It is trained on labelled pages
built from common page parts.

Scripts, styles and comments are never text. A null page counts as empty.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre "
    "search section select summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not text.
RAW_TAGS = "script|style|template|noscript|textarea|svg|iframe"

#: A self-closed ``svg`` has no content; HTML ignores the slash on the other raw elements.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+(?<=/)>"
    rf"|<(?P<raw>{RAW_TAGS})(?=[\s/>])(?:[^>]*+)>(?:.*?</(?P=raw)\s*+>|.*\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>"
    r"|<[!?][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    features: list[str]


def leaf_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with white space collapsed."""
    blocks: list[Block] = []
    stack: list[tuple[str, list[str]]] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            ancestors = {feature for _, features in stack for feature in features}
            blocks.append(Block(text, [*sorted(ancestors), *text_features(text, linked)]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += in_link * len(text)

    at, tag, last = 0, None, page.rfind(">") + 1
    for tag in _TAG.finditer(page, 0, last):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["end"]
        elif name == "br":
            add(" ")
        elif name in BLOCK_TAGS:
            close()
            names = [open_name for open_name, _ in stack]
            if tag["end"]:
                if name in names:
                    del stack[len(names) - 1 - names[::-1].index(name) :]
            elif name not in VOID_TAGS:
                if names and names[-1] in ("p", "li", "dt", "dd", "option") and (names[-1] == "p" or name == names[-1]):
                    stack.pop()
                words = [w for found in _NAMES.findall(tag["rest"]) for w in _WORD.findall("".join(found).lower())]
                # An article's own header holds its title, a page's header does not.
                own = name == "header" and not {"article", "main"}.isdisjoint(names)
                stack.append((name, [f"in {name} of article" if own else f"in {name}", *(f"named {word}" for word in words)]))
    if tag is None or at < last or not _unclosed(tag):
        add(page[at:])
    close()
    return blocks


def _unclosed(tag: re.Match[str]) -> bool:
    """Whether a comment or raw element runs on to the end of the page."""
    if tag[0].startswith("<!--"):
        return not tag[0].endswith("-->")
    return bool(tag["raw"]) and not re.search(rf"</{tag['raw']}\s*>\Z", tag[0], re.IGNORECASE)


def text_features(text: str, linked: int) -> list[str]:
    features = ["any"]
    if 2 * linked > len(text):
        features.append("mostly links")
    if len(text) > 200:
        features.append("long")
    if text[0] in "©®":
        features.append("rights sign")
    return features


@dataclass
class Field:
    """Weights of the two labels (0 other, 1 main text)."""

    features: dict[str, np.ndarray] = field(default_factory=dict)
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most likely label sequence, by Viterbi."""
        gain = self.change.tolist()
        scores, back = [0.0, 0.0], []
        for number, block in enumerate(blocks):
            own = [0.0, 0.0]
            for feature in block.features:
                if feature in self.features:
                    weights = self.features[feature]
                    own[0] += weights[0]
                    own[1] += weights[1]
            if number:
                source = [int(scores[1] + gain[1][y] > scores[0] + gain[0][y]) for y in (0, 1)]
                scores = [scores[source[y]] + gain[source[y]][y] + own[y] for y in (0, 1)]
                back.append(source)
            else:
                scores = own
        labels = [int(scores[1] > scores[0])] if blocks else []
        for source in reversed(back):
            labels.append(source[labels[-1]])
        return labels[::-1]


#: Class or id words that mark the main text's container on labelled pages.
MAIN_NAMES = "article content entry post story text body main page".split()
#: Parts of a page that are not main text: tag and class or id words.
OTHER_PARTS = {
    "nav": "menu nav navigation breadcrumb pagination",
    "header": "header masthead top banner logo",
    "footer": "footer bottom copyright legal",
    "aside": "sidebar related widget side recommended",
    "div": "ad ads advert advertisement sponsored promo cookie notice consent popup newsletter subscribe share social "
    "comments comment reply respond discussion",
    "form": "search login signup contact subscribe",
    "section": "comments related newsletter notice",
    "ul": "menu links tags share",
    "button": "share print button",
}
#: Values of ``role`` on such parts.
OTHER_ROLES = "dialog alertdialog alert banner navigation complementary contentinfo search toolbar".split()


def labelled_pages(n: int = 400, seed: int = 7) -> Iterator[tuple[list[Block], list[int]]]:
    """Made-up pages with the right label of each block.

    Main text comes in a container or straight in the body, among and around other parts.
    """
    rng = random.Random(seed)

    def sentence(mark: str) -> str:
        return mark + " ".join("word" for _ in range(rng.choice((1, 3, 8, 20, 60, 120)))) + "."

    def other(inside: bool = False) -> str:
        tag = rng.choice([tag for tag in OTHER_PARTS if not inside or tag != "header"])
        name = rng.choice(OTHER_PARTS[tag].split())
        named = rng.choice((f' class="{name}"', f' id="{name}"', "" if tag in ("nav", "footer", "aside", "form", "header", "button") else f' role="{rng.choice(OTHER_ROLES)}"'))
        texts = [sentence("x") for _ in range(rng.randrange(1, 5))]
        if tag == "button":
            inner = texts[0]
        elif tag in ("nav", "ul"):
            inner = "".join(f'<li><a href="#">{t}</a></li>' for t in texts)
            inner = f"<ul>{inner}</ul>" if tag == "nav" else inner
        else:
            inner = "".join(rng.choice((f"<p>{t}</p>", f"<div>{t}</div>", f"<h2>{t}</h2>", f"<h3>{t}</h3>")) for t in texts)
        return f"<{tag}{named}>{inner}</{tag}>"

    def main() -> str:
        parts = [f"<h1>{sentence('m')}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randrange(1, 9)):
            form = rng.choice(("<p>{}</p>",) * 6 + ("<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<pre>{}</pre>", "<div>{}</div>", "{}"))
            parts.append(form.format(sentence("m")))
            if rng.random() < 0.08:
                parts.append(other(inside=True))
        tag = rng.choice(("article", "article", "main", "div", "section", ""))
        if tag in ("article", "main") and rng.random() < 0.3:
            parts[0] = f"<header>{parts[0]}</header>"
        name = f' class="{rng.choice(MAIN_NAMES)}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
        return f"<{tag}{name}>{''.join(parts)}</{tag}>" if tag else "".join(parts)

    for _ in range(n):
        before, after = ("".join(other() for _ in range(rng.randrange(4))) for _ in range(2))
        blocks = leaf_blocks(f"<html><head><title>{sentence('x')}</title></head><body>{before}{main()}{after}</body></html>")
        yield blocks, [int(block.text[0] == "m") for block in blocks]


def train(pages: list[tuple[list[Block], list[int]]], steps: int = 150, penalty: float = 1e-3) -> Field:
    """Maximise the likelihood of the labels, with expectations by forward-backward."""
    names = sorted({feature for blocks, _ in pages for block in blocks for feature in block.features})
    index = {name: number for number, name in enumerate(names)}
    longest = max(len(blocks) for blocks, _ in pages)
    x = np.zeros((len(pages), longest, len(names)))
    y = np.zeros((len(pages), longest, 2))
    for number, (blocks, labels) in enumerate(pages):
        for at, (block, label) in enumerate(zip(blocks, labels)):
            x[number, at, [index[feature] for feature in block.features]] = 1
            y[number, at, label] = 1
    there = y.sum(axis=2)
    observed_x = np.einsum("pbf,pby->fy", x, y)
    observed_change = np.einsum("pbi,pbj->ij", y[:, :-1], y[:, 1:])
    weights, change = np.zeros((len(names), 2)), np.zeros((2, 2))
    squares = [np.full_like(weights, 1e-8), np.full_like(change, 1e-8)]
    for _ in range(steps):
        own = np.exp(x @ weights) * there[:, :, None] + (1 - there[:, :, None])
        step = np.exp(change)
        steps_in = np.where(there[:, 1:, None, None] > 0, step, np.eye(2))
        forward, backward = np.empty_like(own), np.ones_like(own)
        forward[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
        for at in range(1, longest):
            reached = np.einsum("pi,pij->pj", forward[:, at - 1], steps_in[:, at - 1]) * own[:, at]
            forward[:, at] = reached / reached.sum(axis=1, keepdims=True)
        for at in range(longest - 2, -1, -1):
            back = np.einsum("pij,pj->pi", steps_in[:, at], own[:, at + 1] * backward[:, at + 1])
            backward[:, at] = back / back.sum(axis=1, keepdims=True)
        chance = forward * backward
        chance *= (there / chance.sum(axis=2))[:, :, None]
        pairs = forward[:, :-1, :, None] * steps_in * (own[:, 1:] * backward[:, 1:])[:, :, None, :]
        pairs *= (there[:, 1:] / pairs.sum(axis=(2, 3)))[:, :, None, None]
        slopes = (
            (observed_x - np.einsum("pbf,pby->fy", x, chance)) / len(pages) - penalty * weights,
            (observed_change - pairs.sum(axis=(0, 1))) / len(pages) - penalty * change,
        )
        for w, slope, square in zip((weights, change), slopes, squares):
            square += slope**2
            w += 0.5 * slope / np.sqrt(square)
    return Field({name: weights[number] for name, number in index.items()}, change)


def main_text(page: str, model: Field) -> str:
    """The main text's blocks, joined by empty lines."""
    blocks = leaf_blocks(page)
    return "\n\n".join(block.text for block, label in zip(blocks, model.decode(blocks)) if label)


def extract_main_text(page: Column, model: Field) -> Column:
    """The main text of each page's HTML, empty if there is none."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html_text or "", model) for html_text in batch], dtype=object)

    return extract(page.cast("string"))
