"""Main text of web pages by a conditional random field over their blocks.

A page is cut into leaf blocks: stretches of text with no block-level tag
between them. Each block has features from the tags above it, with their class
and id words, and from its own text. A linear-chain conditional random field,
trained on labelled pages by gradient ascent, decides for all blocks of a page
at once which are main text: neighbouring blocks mostly share a label. Viterbi's
algorithm finds the best labelling.

Null, empty and tagless input is defined: no page, no text; bare text is one
block. Broken markup ends where the page ends.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sendwave.llm.labelled_pages import labelled_pages

# A quote opens a value only after "=", and only if it is closed; a tag ends at the first ">" outside such values.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<([/!?]?)([a-zA-Z][a-zA-Z0-9:-]*)?((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is never text of the page.
OPAQUE = frozenset("script style noscript template svg math iframe object canvas textarea select option title head".split())
RAW = frozenset("script style textarea title".split())
# All that may stand in a head, whose closing tag may be left out: anything else begins the body.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
# An opening tag of the first kind ends an open element of the second.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# An open paragraph ends where one of these begins, unless a cell or the like lies between.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
LIMITS_PARAGRAPHS = frozenset("p applet button caption html marquee object table td template th".split())

N_FEATURES = 1 << 14


@dataclass
class Block:
    text: str
    above: frozenset[str]  # tags and class words above the block
    parent: str  # the last of them
    linked: int  # characters inside links


def _context(tag: str, attributes: str) -> tuple[str, ...]:
    found = NAMES.findall(attributes) if attributes else ()
    return (tag, *(f".{w}" for names in found for w in WORDS.findall(names.lower())))


def blocks(page: str) -> list[Block]:
    """The page's leaf blocks in order, character references decoded and white space made single."""
    out: list[Block] = []
    # Open elements: tag, all names from the top down to it, the last name, and where the nearest paragraph or limit is.
    stack: list[tuple[str, frozenset[str], str, int]] = []
    parts: list[str] = []
    linked = hidden = links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, above, parent, _ = stack[-1] if stack else ("", frozenset(), "", -1)
            out.append(Block(text, above, parent, linked))
        parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal hidden, links
        for gone, *_ in stack[depth:]:
            hidden -= gone in OPAQUE
            links -= gone == "a"
        del stack[depth:]

    def innermost(name: str) -> int | None:
        return next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)

    at = 0
    while at < len(page):
        tag = TAG.search(page, at)
        while tag and not (tag[1] or tag[2] or tag[0].startswith("<!--")):
            tag = TAG.search(page, tag.start() + 1)  # a lone "<" is text
        end = tag.start() if tag else len(page)
        if stack and stack[-1][0] == "head" and page[at:end].strip():
            leave(len(stack) - 1)
        if end > at and not hidden:
            parts.append(page[at:end])
            linked += (end - at) * (links > 0)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or tag[1] in ("!", "?"):
            continue
        if name not in INLINE:
            close()
        if tag[1]:
            depth = innermost(name)
            if depth is not None:
                leave(depth)
            continue
        if hidden and name not in IN_HEAD:
            head = innermost("head")
            if head is not None and (name == "body" or head == len(stack) - 1):
                leave(head)
        if name not in VOID and not tag[3].endswith("/"):
            if name in ENDS_PARAGRAPH and stack and stack[-1][3] >= 0 and stack[stack[-1][3]][0] == "p":
                leave(stack[-1][3])
            if name in CLOSED_BY and stack and stack[-1][0] in CLOSED_BY[name]:
                stack.pop()
            if name in RAW:
                closing = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = closing.end() if closing else len(page)
                continue
            names = _context(name, tag[3])
            above = stack[-1][1] if stack else frozenset()
            # Elements that add no name share one set, so deep pages take no more memory than flat ones.
            near = len(stack) if name in LIMITS_PARAGRAPHS else stack[-1][3] if stack else -1
            stack.append((name, above if above.issuperset(names) else above.union(names), names[-1], near))
            hidden += name in OPAQUE
            links += name == "a"
    close()
    return out


@lru_cache(maxsize=100_000)
def _slot(name: str) -> int:
    value = 2166136261
    for byte in name.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % N_FEATURES


def features(page: list[Block]) -> list[list[int]]:
    """The numbers of the features that hold for each block."""
    rows = []
    for block in page:
        text, size = block.text, len(block.text)
        names = {"always", f"size {min(size.bit_length(), 9)}", f"linked {block.linked * 4 // max(size, 1)}"}
        names |= {f"above {w}" for w in block.above}
        if block.parent:
            names.add(f"parent {block.parent}")
        if text[-1] in ".!?:;\"'”»":
            names.add("ends a sentence")
        if "©" in text[:3]:
            names.add("copyright")
        rows.append([_slot(n) for n in sorted(names)])
    return rows


@dataclass
class Field:
    weights: np.ndarray  # N_FEATURES x 2: for boilerplate and main text
    moves: np.ndarray  # 2 x 2: from one block's label to the next one's


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's label probabilities, and the expected number of each label pair."""
    n = len(scores)
    forward, backward = scores.copy(), np.zeros_like(scores)
    for i in range(1, n):
        forward[i] += np.logaddexp(*(forward[i - 1][:, None] + moves))
    for i in range(n - 2, -1, -1):
        after = moves + scores[i + 1] + backward[i + 1]
        backward[i] = np.logaddexp(after[:, 0], after[:, 1])
    whole = np.logaddexp(*forward[-1])
    pairs = np.exp(forward[:-1, :, None] + moves + (scores[1:] + backward[1:])[:, None, :] - whole).sum(axis=0)
    return np.exp(forward + backward - whole), pairs


def train(pages: list[tuple[str, list[int]]], rounds: int = 12, rate: float = 0.5, decay: float = 1e-4) -> Field:
    """Fit the field to pages with a label (1: main text) for each block, by AdaGrad on the likelihood."""
    field = Field(np.zeros((N_FEATURES, 2)), np.zeros((2, 2)))
    seen, seen_moves = np.full((N_FEATURES, 2), 1e-8), np.full((2, 2), 1e-8)
    examples = [(features(blocks(page)), np.array(labels)) for page, labels in pages]
    for _ in range(rounds):
        for rows, labels in examples:
            at = np.concatenate([np.array(r) for r in rows])
            block = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
            scores = np.array([field.weights[r].sum(axis=0) for r in rows])
            chance, pairs = _marginals(scores, field.moves)
            error = np.eye(2)[labels] - chance
            slope = np.zeros_like(field.weights)
            np.add.at(slope, at, error[block])
            used = np.unique(at)
            slope = slope[used] - decay * field.weights[used]
            seen[used] += slope**2
            field.weights[used] += rate * slope / np.sqrt(seen[used])
            counted = np.zeros((2, 2))
            np.add.at(counted, (labels[:-1], labels[1:]), 1)
            slope = counted - pairs - decay * field.moves
            seen_moves += slope**2
            field.moves += rate * slope / np.sqrt(seen_moves)
    return field


def decode(rows: list[list[int]], weights: list[float], moves: list[list[float]]) -> list[bool]:
    """The likeliest labelling of a page's blocks; weights are those for main text less those against."""
    against, main = 0.0, sum([weights[f] for f in rows[0]])
    back: list[tuple[bool, bool]] = []
    for row in rows[1:]:
        gain = sum([weights[f] for f in row])
        stay, leave = against + moves[0][0], main + moves[1][0]
        enter, go_on = against + moves[0][1], main + moves[1][1]
        back.append((leave > stay, go_on >= enter))
        against, main = max(stay, leave), max(enter, go_on) + gain
    label = main > against
    labels = [label]
    for was_main in reversed(back):
        label = was_main[label]
        labels.append(label)
    return labels[::-1]


def main_text(page: str | None, weights: list[float], moves: list[list[float]]) -> str:
    found = blocks(page or "")
    if not found:
        return ""
    return " ".join([b.text for b, is_main in zip(found, decode(features(found), weights, moves), strict=True) if is_main])


def _extract(field: Field) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    weights, moves = (field.weights[:, 1] - field.weights[:, 0]).tolist(), field.moves.tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), weights, moves) for page in batch.column("html")]
            names = [n for n in batch.schema.names if n != "html"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                names=[*names, "text", "n_chars"],
            )

    return run


def extract(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """The pages with ``text`` and ``n_chars`` in place of ``html``; columns of those names are replaced."""
    rows = pages.select([c for c in pages.columns if c not in ("text", "n_chars")])
    schema = rows.drop("html").schema.add("text", "string").add("n_chars", "long")
    return rows.mapInArrow(_extract(field or train(labelled_pages())), schema)
