"""Language-model scores of texts by context-tree weighting over bytes.

A byte is coded as eight binary decisions. Each decision has a context tree over
the preceding bytes, and every node of it a Krichevsky-Trofimov estimate from
its counts. Weighting mixes the estimates of all depths by how well each would
have coded the corpus. The mixture depends on the counts alone, not on the order
of the texts, so the corpus is counted in parallel.

The context of a byte is the ``DEPTH`` bytes before it, over all borders of words
and characters, back to the text's start. The tree holds every context of the
corpus and grows with it. A context and the byte after it make one 64-bit code.
Each distinct code is scored once; all codes with the same last two context bytes
are a subtree, which one task works out as sorted arrays. Between tasks, codes and
what belongs to them travel as packed blocks, one or more for each subtree: sorted
codes differ little, so that a block takes few bytes a code.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType

from sendwave.llm.storage import keep
from sendwave.llm.text import Texts, mix, slices

END = 255  # stands before and after every text; no UTF-8 text contains it
DEPTH = 7
SPLIT = 2  # context bytes that name a subtree
SUBTREE_ROWS = 500_000
HELD_CODES = 4_000_000  # distinct codes that a task holds while it counts
MERGE_RANGES = 16  # parts in which they are merged, chosen by every MERGE_STEP-th code
MERGE_STEP = 256
FREQUENT = 1 << 21  # codes whose scores every task holds, at most
SLOT_BITS = 21
NO_CODE = -1  # eight ends in a row
MANY_USES = 1 << 16
ROWS = 1 << 12  # texts whose sums travel in one block
BLOCK = "subtree bigint, size bigint, block binary"


def enclosed(texts: Texts) -> pa.Array:
    """The texts with an end before and after each."""
    bounds = texts.bounds + 2 * np.arange(len(texts.bounds))
    data = np.full(bounds[-1], END, dtype=np.uint8)
    inside = np.ones(len(data), dtype=bool)
    inside[bounds[:-1]] = inside[bounds[1:] - 1] = False
    data[inside] = texts.data
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def codes(spelled: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Context and next byte of every byte but the first of each text as one number, and the text it belongs to.

    The last context byte is the highest, so that contexts with the same end lie together.
    """
    _, offsets, data = spelled.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(spelled) + 1, spelled.offset * 4).astype(np.int64)
    # Seven bytes before the first one, so that eight end at every byte.
    data = np.concatenate((np.zeros(DEPTH, np.uint8), np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]))
    bounds = bounds - bounds[0]
    size = np.diff(bounds)
    eight = np.ndarray(bounds[-1], "<u8", data, strides=(1,)).copy()
    for place in range(DEPTH):  # what stands before the text is no context
        at = bounds[:-1][size > place] + place
        eight[at] &= np.uint64((1 << 64) - (1 << (8 * (DEPTH - place))))
    code = (eight << np.uint64(8) | eight >> np.uint64(56)).view(np.int64)
    spelt = np.ones(len(code), dtype=bool)
    spelt[bounds[:-1][size > 0]] = False
    return code[spelt], np.repeat(np.arange(len(size)), size)[spelt]


def pack(subtree: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per subtree with its part of the columns, 64-bit numbers each; ``subtree`` is sorted."""
    first = np.flatnonzero(np.diff(subtree, prepend=subtree[:1] - 1))
    last = np.append(first[1:], len(subtree))
    planes = np.empty((len(columns), 8, len(subtree)), np.uint8)
    for plane, column in zip(planes, columns, strict=True):
        for place in range(8):  # one by one: many times faster than a transposed copy
            plane[place] = column.view(np.uint8)[place::8]
    packed = [pa.compress(np.ascontiguousarray(planes[:, :, a:b]), codec="zstd", asbytes=True) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    return pa.RecordBatch.from_arrays(
        [pa.array(subtree[first]), pa.array(last - first), pa.array(packed, pa.binary())], names=["subtree", "size", "block"]
    )


def unpack(size: int, block: bytes, columns: int) -> np.ndarray:
    """The columns of one packed block as 64-bit integers."""
    planes = np.frombuffer(pa.decompress(block, 8 * columns * size, codec="zstd"), np.uint8).reshape(columns, 8, size)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 64):
            yield from batch.slice(at, 64).to_pylist()


def subtree_of(code: np.ndarray) -> np.ndarray:
    return code >> (8 * (DEPTH + 1 - SPLIT))


def _merged(held: list[np.ndarray]) -> np.ndarray:
    """Rows of codes, uses and learned uses, summed by code and sorted."""
    rows = np.concatenate(held, axis=1)
    rows = rows[:, np.argsort(rows[0], kind="stable")]  # quick for parts that are sorted
    first = np.flatnonzero(np.concatenate(([True], rows[0, 1:] != rows[0, :-1])))
    return np.stack((rows[0, first], *np.add.reduceat(rows[1:], first, axis=1)))


def _merged_ranges(held: list[np.ndarray]) -> Iterator[np.ndarray]:
    """What ``_merged`` returns, in ranges of whole subtrees, so that only one range is copied and sorted at a time."""
    some = np.sort(np.concatenate([h[0, ::MERGE_STEP] for h in held]))
    limits = np.unique(subtree_of(some[:: len(some) // MERGE_RANGES + 1]))[1:] << (8 * (DEPTH + 1 - SPLIT))
    cuts = [np.concatenate(([0], np.searchsorted(h[0], limits), [h.shape[1]])) for h in held]
    for at in range(len(limits) + 1):
        rows = [h[:, c[at] : c[at + 1]] for h, c in zip(held, cuts, strict=True) if c[at] < c[at + 1]]
        if rows:
            yield _merged(rows)


def _count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    for batch, texts in slices(batches, "text"):
        code, owner = codes(enclosed(texts))
        learned = batch.column("learned").to_numpy(zero_copy_only=False)[owner]
        for part, learns in ((code[learned], 1), (code[~learned], 0)):
            if len(part):
                distinct, uses = np.unique(part, return_counts=True)
                held.append(np.stack((distinct, uses, uses * learns)))
        if sum(h.shape[1] for h in held) >= HELD_CODES:
            held = list(_merged_ranges(held))
            if sum(h.shape[1] for h in held) >= HELD_CODES // 2:
                while held:
                    rows = held.pop()
                    yield pack(subtree_of(rows[0]), list(rows))
    if held:
        for rows in _merged_ranges(held):
            yield pack(subtree_of(rows[0]), list(rows))


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block per subtree from blocks sorted by subtree."""
    for subtree, blocks in groupby(_blocks(batches), itemgetter("subtree")):
        held: list[np.ndarray] = []
        for block in blocks:
            held.append(unpack(block["size"], block["block"], 3))
            if sum(h.shape[1] for h in held[1:]) >= max(SUBTREE_ROWS, held[0].shape[1]):
                held = [_merged(held)]
        rows = _merged(held)
        yield pack(np.full(rows.shape[1], subtree), list(rows))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln(gamma(x)) for x >= 8, by Stirling's series."""
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def _log_gammas(first: float, n: int = 1 << 14) -> np.ndarray:
    """ln(gamma(first + i)) for i below n."""
    steps = np.cumsum(np.log(first + np.arange(n)))
    start = _log_gamma(np.array([first + 8]))[0] - steps[7]
    return start + np.concatenate(([0.0], steps[:-1]))


_HALVES, _WHOLES = _log_gammas(0.5), _log_gammas(1.0)


def _gamma_of(counts: np.ndarray, table: np.ndarray, first: float) -> np.ndarray:
    out = table[np.minimum(counts, len(table) - 1)]
    large = counts >= len(table)
    out[large] = _log_gamma(counts[large] + first)
    return out


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of sequences with these counts of zeros and ones."""
    return _gamma_of(zeros, _HALVES, 0.5) + _gamma_of(ones, _HALVES, 0.5) - _gamma_of(zeros + ones, _WHOLES, 1.0) - np.log(np.pi)


def weigh(own: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """ln of the weighted probability of a node, and the share of its own estimate in it."""
    both = np.logaddexp(own, deeper) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


class Contexts:
    """The distinct contexts of one depth with their next bytes, sorted, and how often each pair was learned.

    ``place`` tells where each of the ``keys`` it was made from stands in them.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray) -> None:
        order = np.argsort(keys)
        ordered = keys[order]
        first = _starts(ordered)
        self.key = ordered[first]
        self.n = np.add.reduceat(n[order], first)
        self.place = np.empty(len(keys), dtype=np.int64)
        self.place[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(keys))))

    def shorter(self) -> Contexts:
        """The same without the first byte of each context."""
        return Contexts(self.key >> 16 << 8 | self.key & 255, self.n)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct number of a sorted array begins."""
    new = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


def context_depths(code: np.ndarray, n: np.ndarray) -> list[Contexts]:
    """The contexts of all depths from ``SPLIT`` down to ``DEPTH``."""
    depths = [Contexts(code, n)]
    for _ in range(SPLIT, DEPTH):
        depths.insert(0, depths[0].shorter())
    return depths


class Level:
    """The nodes of one depth for one of the eight decisions, and which of them each context and next byte passes."""

    def __init__(self, contexts: Contexts, decision: int) -> None:
        self.first = _starts(contexts.key >> (8 - decision))
        self.node = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, len(contexts.key))))
        self.ones = np.add.reduceat(contexts.n * (contexts.key >> (7 - decision) & 1), self.first)
        self.zeros = np.add.reduceat(contexts.n, self.first) - self.ones

    def settle(self, below: np.ndarray | None) -> np.ndarray:
        """Set every node's share and estimate; return ln of its weighted probability.

        ``below`` is the sum of that of the nodes one byte deeper.
        """
        own = estimate(self.zeros, self.ones)
        self.next_one = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        if below is None:
            self.share = np.ones(len(own))
            return own
        total, self.share = weigh(own, below)
        return total


def mixture(depths: list[Contexts], levels: list[Level], mixed: np.ndarray, left: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Chance of a one for every longest context and next byte.

    The levels' estimates are added to ``mixed`` while weight is ``left``; all three
    arrays are given for the shortest contexts. A context that the corpus does not
    hold leaves the rest to the deepest one that it does, whose estimate is ``last``.
    """
    for contexts, level in zip(depths, levels, strict=True):
        if contexts is not depths[0]:
            mixed, left, last = mixed[up], left[up], last[up]
        up = contexts.place
        seen = (level.zeros + level.ones > 0)[level.node]
        chance = level.next_one[level.node]
        share = np.where(seen, level.share[level.node], 0.0)
        mixed = mixed + left * share * chance
        left = left * (1 - share)
        last = np.where(seen, chance, last)
    return mixed + left * last


def _subtree_levels(depths: list[Contexts], decision: int) -> tuple[list[Level], np.ndarray]:
    """The settled levels from ``SPLIT`` down, and ln of the weighted probability of the first one's nodes."""
    levels = [Level(contexts, decision) for contexts in depths]
    weighted = levels[-1].settle(None)
    for at in range(len(levels) - 2, -1, -1):
        parent = levels[at].node[depths[at].place[levels[at + 1].first]]
        weighted = levels[at].settle(np.bincount(parent, weights=weighted, minlength=len(levels[at].first)))
    return levels, weighted


def _whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Sorted codes, their uses and learned uses, a number of whole subtrees at a time."""
    held: list[np.ndarray] = []
    for block in _blocks(batches):
        held.append(unpack(block["size"], block["block"], 3))
        if sum(h.shape[1] for h in held) >= SUBTREE_ROWS:
            yield np.concatenate(held, axis=1)
            held = []
    if held:
        yield np.concatenate(held, axis=1)


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per last context byte and decision: counts, and the weighted probabilities of the subtrees below."""
    for code, _, n in _whole_subtrees(batches):
        depths = context_depths(code, n)
        for decision in range(8):
            levels, weighted = _subtree_levels(depths, decision)
            top = levels[0]
            key = depths[0].key[top.first]
            last, known = (key >> 16) & 255, (key & 255) >> (8 - decision)
            place, key = pd.factorize((last << 8) | (2**decision + known))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key),
                    pa.array(np.bincount(place, weights=top.zeros).astype(np.int64)),
                    pa.array(np.bincount(place, weights=top.ones).astype(np.int64)),
                    pa.array(np.bincount(place, weights=weighted)),
                ],
                names=["node", "zeros", "ones", "weighted"],
            )


def _root(tops: pd.DataFrame) -> np.ndarray:
    """Mixture so far, weight left and deepest estimate after depths 0 and 1, by last byte and decision."""
    zeros, ones, below = np.zeros((256, 256), np.int64), np.zeros((256, 256), np.int64), np.zeros((256, 256))
    at = tops["node"].to_numpy(np.int64)
    for table, name in ((zeros, "zeros"), (ones, "ones"), (below, "weighted")):
        table.ravel()[at] = tops[name]
    weighted, share = weigh(estimate(zeros, ones), below)
    chance = (ones + 0.5) / (zeros + ones + 1)
    _, root_share = weigh(estimate(zeros.sum(axis=0), ones.sum(axis=0)), np.where(zeros + ones > 0, weighted, 0.0).sum(axis=0))
    root_chance = (ones.sum(axis=0) + 0.5) / (zeros.sum(axis=0) + ones.sum(axis=0) + 1)
    seen = zeros + ones > 0
    mixed = np.where(seen, root_share * root_chance + (1 - root_share) * share * chance, root_chance)
    left = np.where(seen, (1 - root_share) * (1 - share), 0.0)
    return np.stack((mixed, left, np.where(seen, chance, root_chance)))


def code_scores(code: np.ndarray, n: np.ndarray, root: np.ndarray) -> np.ndarray:
    """log10 probability of the next byte of every code; ``code`` holds whole subtrees."""
    depths = context_depths(code, n)
    top, spelled = depths[0].key, depths[-1].key
    total = np.zeros(len(spelled))
    for decision in range(8):
        levels, _ = _subtree_levels(depths, decision)
        one = mixture(depths, levels, *root[:, (top >> 16) & 255, 2**decision + ((top & 255) >> (8 - decision))])
        total += np.log10(np.where((spelled >> (7 - decision)) & 1, one, 1 - one))
    return total[depths[-1].place]


def _score_codes(root: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, uses, n in _whole_subtrees(batches):
            yield pack(subtree_of(code), [code, uses, code_scores(code, n, root)])

    return run


def slot_of(code: np.ndarray) -> np.ndarray:
    """One of ``2**SLOT_BITS`` slots for each code; similar codes are spread evenly."""
    return (mix(code.view(np.uint64)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def places_of(code: np.ndarray, known: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where each code stands in ``known``, which is sorted by slot; the last place, which is no code's, for others.

    ``first`` tells where each slot begins. Most codes are found at once, without sorting them.
    """
    slot = slot_of(code)
    at, end = first[slot], first[slot + 1]
    left = np.flatnonzero(known[at] != code)
    while len(left):
        at[left] += 1
        over = at[left] >= end[left]
        at[left[over]] = len(known) - 1
        left = left[~over]
        left = left[known[at[left]] != code[left]]
    return at


def _text_sums(known: np.ndarray, scores: np.ndarray, first: np.ndarray):
    """Per text, the sum of the scores of its known codes, and the list of its other codes; for tables of ``_table``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            code, owner = codes(enclosed(texts))
            at = places_of(code, known, first)
            part = np.bincount(owner, weights=scores[at], minlength=len(texts))
            other = at == len(known) - 1
            bounds = np.searchsorted(owner[other], np.arange(len(texts) + 1))
            rest = [pa.compress(c.tobytes(), codec="zstd", asbytes=True) for c in np.split(np.ascontiguousarray(code[other]), bounds[1:-1])]
            own = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in own), pa.array(part), pa.array(np.diff(bounds)), pa.array(rest, pa.binary())], names=[*own, "part", "size", "rest"])

    return run


def _other_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the codes that texts were left with, and the rows of these texts."""

    def packed() -> Iterator[pa.RecordBatch]:
        code, row = np.concatenate(codes_held), np.repeat(rows_held, [len(c) for c in codes_held])
        codes_held.clear()
        rows_held.clear()
        # Sorted and packed a part at a time: a subtree may be in several blocks.
        for part in np.array_split(np.argsort(code, kind="stable"), MERGE_RANGES):
            if len(part):
                yield pack(subtree_of(code[part]), [code[part], row[part]])

    codes_held: list[np.ndarray] = []
    rows_held: list[int] = []
    held = 0
    for text in _blocks(batches):
        if text["size"]:
            codes_held.append(np.frombuffer(pa.decompress(text["rest"], 8 * text["size"], codec="zstd"), np.int64))
            rows_held.append(text["row"])
            held += text["size"]
        if held >= HELD_CODES:
            yield from packed()
            held = 0
    if held:
        yield from packed()


def _other_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows and sums of their codes' scores; each subtree's scores stand before its texts' codes."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    known, worth = np.zeros(0, np.int64), np.zeros(0)
    for block in _blocks(batches):
        if block["scored"]:
            known, _, bits = unpack(block["size"], block["block"], 3)
            worth = bits.view(np.float64)
            continue
        code, row = unpack(block["size"], block["block"], 2)
        held.append((row, worth[np.searchsorted(known, code)]))
        if sum(len(row) for row, _ in held) >= HELD_CODES // 2:
            held = [_sum_by_row(held)]
            if len(held[0][0]) >= HELD_CODES // 4:
                yield _pack_sums(*held.pop())
    if held:
        yield _pack_sums(*_sum_by_row(held))


def _sum_by_row(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    row, worth = (np.concatenate(x) for x in zip(*held, strict=True))
    held.clear()
    order = np.argsort(row)
    row = row[order]
    first = _starts(row)
    return row[first], np.add.reduceat(worth[order], first)


def _pack_sums(row: np.ndarray, more: np.ndarray) -> pa.RecordBatch:
    """One block for each ``ROWS`` neighbouring rows."""
    return pack(row // ROWS, [row, more]).rename_columns(["rows", "size", "block"])


def _row_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sum per row from blocks sorted by ``rows``."""
    for _, blocks in groupby(_blocks(batches), itemgetter("rows")):
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for block in blocks:
            row, bits = unpack(block["size"], block["block"], 2)
            held.append((row, bits.view(np.float64)))
            if sum(len(row) for row, _ in held) >= SUBTREE_ROWS:
                held = [_sum_by_row(held)]
        row, more = _sum_by_row(held)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(more)], names=["row", "more"])


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many codes have each number of uses; numbers above ``MANY_USES`` count as that."""
    for _, uses, _ in _whole_subtrees(batches):
        number, n = np.unique(np.minimum(uses, MANY_USES), return_counts=True)
        total = np.bincount(np.searchsorted(number, np.minimum(uses, MANY_USES)), weights=uses).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(n), pa.array(total)], names=["uses", "n", "total"])


def _least_uses(counted: DataFrame) -> int:
    """The uses from which on a code belongs to the ``FREQUENT`` most used ones."""
    by_uses = counted.mapInArrow(_uses, "uses bigint, n bigint, total bigint").groupBy("uses").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas()
    by_uses = by_uses.sort_values("uses", ascending=False)
    fits = by_uses["uses"][by_uses["n"].cumsum() <= FREQUENT]
    return int(fits.min()) if len(fits) else int(by_uses["total"].sum()) // FREQUENT + 1


def _frequent(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, uses, bits in _whole_subtrees(batches):
            often = uses >= least
            yield pa.RecordBatch.from_arrays([pa.array(code[often]), pa.array(bits.view(np.float64)[often])], names=["key", "score"])

    return run


def _table(scores: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequent codes by slot and their scores, at the end a number that no code has, with zero; and where each slot begins."""
    held = scores.select("key", "score").toArrow()
    key, score = held["key"].to_numpy(), held["score"].to_numpy()
    slot = slot_of(key)
    order = np.argsort(slot)
    first = np.searchsorted(slot[order], np.arange((1 << SLOT_BITS) + 1)).astype(np.int32)
    return np.append(key[order], NO_CODE), np.append(score[order], 0.0), first


def score(documents: DataFrame, learned: Column) -> DataFrame:
    """The documents without text, plus ``score``: the text's log10 probability, its end included.

    The tree is learned from the rows for which ``learned`` holds. Null texts count
    as empty. Every row is scored by itself; repeated rows get the same score up to
    rounding. Columns named score, row, part, size or rest are left out.
    """
    learning = documents.select("text", F.coalesce(learned, F.lit(False)).alias("learned"))
    counted = learning.mapInArrow(_count_codes, BLOCK).repartition("subtree").sortWithinPartitions("subtree")
    counted = keep(counted.mapInArrow(_merge_counts, BLOCK), "context-counts")
    tops = counted.mapInArrow(_tops, "node bigint, zeros bigint, ones bigint, weighted double").groupBy("node").agg(
        F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("weighted")
    )
    scores = keep(counted.mapInArrow(_score_codes(_root(tops.toPandas())), BLOCK), "context-scores")
    own = [c for c in documents.columns if c not in ("text", "score", "row", "part", "size", "rest")]
    schema = documents.select(own).schema.add("part", DoubleType()).add("size", LongType()).add("rest", BinaryType())
    frequent = scores.mapInArrow(_frequent(_least_uses(counted)), "key bigint, score double")
    rows = documents.select(*own, "text").mapInArrow(_text_sums(*_table(frequent)), schema)
    rows = keep(rows.withColumn("row", F.monotonically_increasing_id()), "text-parts")
    others = rows.select("row", "size", "rest").mapInArrow(_other_codes, BLOCK).withColumn("scored", F.lit(False))
    met = scores.withColumn("scored", F.lit(True)).unionByName(others).repartition("subtree").sortWithinPartitions("subtree", F.desc("scored"))
    sums = met.mapInArrow(_other_sums, "rows bigint, size bigint, block binary").repartition("rows").sortWithinPartitions("rows")
    rest = sums.mapInArrow(_row_sums, "row bigint, more double")
    return rows.join(rest, "row", "left").withColumn("score", F.col("part") + F.coalesce("more", F.lit(0.0))).select(*own, "score")
