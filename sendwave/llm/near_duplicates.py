"""Exact Jaccard similarity join of documents on word shingles, by parity sketches.

Each document is the set of its distinct runs of ``width`` consecutive words.
Two documents link when their sets' Jaccard similarity reaches ``percent``.

The sets are never compared pair by pair. A set's parity sketch has many bits;
every shingle flips one. Two sketches then differ in at most as many bits as the
sets have shingles not in common, and for a link that number is bounded by the
set sizes. The sketch is cut into more words than the bound, so linked documents
agree on at least one whole word, and an equality join on sketch words finds
every link. Set sizes fall into bands that share one number of words. As only
equality of sketch words matters, a word is kept as the XOR of one 64-bit code
per flipped bit instead of its long, mostly empty bit string.

The words are many and most occur once. They are shuffled once, packed into blocks
of a few bytes a word, and only those that several sets share become rows.

Documents with equal sets count as one node, so exact copies cost nothing. In
rounds, nodes are compared with nodes of other components that are their sketch
words' centres, those they share most words with, as long as that connects much.
Then only pairs whose ends are still in different components are compared. A short second sketch sifts the pairs before
their sets are fetched.
Every pair that shares a rare word is thereby either verified or already
connected, and no link between components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwave.llm.components import components
from sendwave.llm.storage import keep
from sendwave.llm.text import LOWER_CODES, Texts, arrays, mix, repeats, run_hashes, slices, windows

BAND_RATIO = 1.25
# Two more sketches, whose Hamming distances sift the candidates: a short one of
# every set, and a long one for the sets of candidates.
SIFT_LONGS = 8
FINE_LONGS = 64
# Orders by which sketch words choose their centres, and centres that a node is compared with in a round.
CENTRES = 8
# Sketch words are shuffled in blocks. The first BLOCK_BITS bits of its key name a word's block; it holds 32 more bits
# of the key, the first 40 of the node and 16 for the place. Words or nodes taken for equal only make more candidates.
BLOCK_BITS = 12
WORD_BYTES = 11
HELD_WORDS = 1 << 20
NODE_SHIFT = 24

_U = np.uint64


def difference_bound(sizes: float, percent: int) -> int:
    """Most shingles that two linked sets, of ``sizes`` shingles together, do not share."""
    return math.floor(sizes * (100 - percent) / (100 + percent) + 1e-9)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Lower size limits of the bands, beginning where sets can link without being equal."""
    size = 1
    while difference_bound(2 * size + 1, percent) < 1:
        size += 1
    limits = [size]
    while limits[-1] <= largest / percent * 100:
        limits.append(max(limits[-1] + 1, math.ceil(limits[-1] * BAND_RATIO)))
    return np.array(limits + [max(limits[-1] + 1, math.ceil(limits[-1] * BAND_RATIO))])


def band_words(limits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """How many words the sketches of each band have, and how many of them are spare.

    One word more than linked sets can differ in would do, were none empty. A word
    that no shingle fell into says nothing and is left out, unless a document has
    more empty words than there are spare ones. The number of spare words is well
    above what the smallest sets of the band are expected to leave empty.
    """
    bound = np.array([difference_bound(2 * (top - 1), percent) for top in limits[1:]], dtype=np.int64)
    smallest = limits[:-1] * percent / 100
    spare = np.full(len(bound), 4)
    for _ in range(4):
        words = bound + 1 + spare
        spare = 4 + np.ceil(1.5 * words * np.exp(-smallest / words)).astype(np.int64)
    return bound + 1 + spare, spare


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every document's distinct shingles, document by document, and their bounds."""
    words = texts.spans()
    hashes = texts.hashes(words, LOWER_CODES)
    first, doc = windows(words, width)
    last = first + width
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    first = np.concatenate((first, words.bounds[short]))
    last = np.concatenate((last, words.bounds[short + 1]))
    doc = np.concatenate((doc, short))
    order = np.argsort(doc, kind="stable")
    doc, values = doc[order], run_hashes(hashes, first, last)[order]
    again, _ = repeats(values ^ (doc.astype(np.uint64) * _U(0xD6E8FEB86659FD93)))
    doc, values = doc[~again], values[~again]
    return values, np.searchsorted(doc, np.arange(len(texts) + 1))


def sketch_words(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The join keys of every set, one per sketch word, band and position included; their bounds; and their bands.

    With the band comes the number of words that the set can do without there:
    ``band << 32 | number``.
    """
    sizes = np.diff(bounds)
    limits = size_bands(percent, int(sizes.max(initial=1)))
    home = np.searchsorted(limits, sizes, side="right") - 1
    docs, bands = [], []
    # A link belongs to the band of its larger set, which may lie one or more above the smaller one's.
    for step in range(len(limits)):
        band = home + step
        inside = (sizes > 0) & (band >= 0) & (band < len(limits) - 1)
        inside[inside] = limits[band[inside]] * percent <= sizes[inside] * 100 if step else True
        if step and not inside.any():
            break
        docs.append(np.flatnonzero(inside))
        bands.append(band[inside])
    below = np.flatnonzero((home < 0) & (sizes > 0) & (limits[0] * percent <= sizes * 100))
    docs.append(below)
    bands.append(np.zeros(len(below), dtype=np.int64))
    doc, band = np.concatenate(docs), np.concatenate(bands)
    words, spare = (x[band] for x in band_words(limits, percent))
    # A linked set is neither larger than the band allows nor than this set's own size does.
    size = sizes[doc]
    partner = np.minimum(limits[band + 1] - 1, size * 100 // percent)
    linked_differ = (size + partner) * (100 - percent) // (100 + percent)
    offset = np.concatenate(([0], np.cumsum(words)))
    row = np.repeat(np.arange(len(doc)), size)
    item = values[np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(bounds[doc], size)]
    place = ((item >> _U(32)) * words[row].astype(np.uint64) >> _U(32)).astype(np.int64) + offset[row]
    sketch = np.zeros(offset[-1], dtype=np.uint64)
    np.bitwise_xor.at(sketch, place, mix(item))
    empty = np.bincount(place, minlength=offset[-1]) == 0
    owner = np.repeat(np.arange(len(doc)), words)
    empties = np.bincount(owner[empty], minlength=len(doc))
    many_empty = empties > spare
    use = ~empty | many_empty[owner]
    # Linked sets differ in so many words at most; a set that counts its empty words needs them all.
    needless = np.where(many_empty, 0, words - empties - linked_differ - 1)
    places = (band << 32 | needless)[owner]
    position = np.arange(offset[-1]) - offset[owner]
    keys = mix(sketch ^ mix((band[owner].astype(np.uint64) << _U(40)) + position.astype(np.uint64) + _U(1)))
    owner_doc = doc[owner][use]
    order = np.argsort(owner_doc, kind="stable")
    return keys[use][order], np.searchsorted(owner_doc[order], np.arange(len(sizes) + 1)), places[use][order]


def set_ids(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id for each distinct set, whatever the order of its shingles."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values ^ _U(0x51ED270B)), dtype=np.uint64)))
    return mix((total[bounds[1:]] - total[bounds[:-1]]) ^ np.diff(bounds).astype(np.uint64))


def sift_sketches(values: np.ndarray, bounds: np.ndarray, longs: int = SIFT_LONGS) -> np.ndarray:
    """A parity sketch of 64 * longs bits per set, one after the other."""
    bit = mix(values ^ _U(0x2545F491)) % _U(64 * longs)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    out = np.zeros((len(bounds) - 1) * longs, dtype=np.uint64)
    np.bitwise_xor.at(out, row * longs + (bit >> _U(6)).astype(np.int64), _U(1) << (bit & _U(63)))
    return out


def _may_link(percent: int) -> Column:
    """Whether two rows' sizes and sift sketches leave a link possible."""
    apart = sum((F.bit_count(F.col("sifta")[i].bitwiseXOR(F.col("siftb")[i])) for i in range(SIFT_LONGS)), F.lit(0))
    sizes = F.col("na") + F.col("nb")
    return (apart * (100 + percent) <= sizes * (100 - percent)) & (
        F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    )


Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _signatures(width: int) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            values, bounds = shingle_sets(texts, width)
            sift = arrays(sift_sketches(values, bounds), np.arange(len(texts) + 1) * SIFT_LONGS)
            ids = pa.array(set_ids(values, bounds).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(np.diff(bounds)), ids, sift],
                names=["doc_id", "text_id", "n_shingles", "node", "sift"],
            )

    return run


def pack_words(keys: np.ndarray, nodes: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Sketch words as one row per block: its number and its words, ``WORD_BYTES`` each."""
    order = np.argsort(keys)
    keys, nodes, places = keys[order], nodes[order], places[order]
    block = (keys >> _U(64 - BLOCK_BITS)).astype(np.int32)
    first = np.flatnonzero(np.diff(block, prepend=-1))
    # A set may always leave out fewer words than it can do without.
    place = ((places >> 32 & 63) << 10 | np.minimum(places & 0xFFFFFFFF, 1023)).astype("<u2")
    words = np.empty((len(keys), WORD_BYTES), dtype=np.uint8)
    words[:, :4] = (keys >> _U(32 - BLOCK_BITS)).astype("<u4").view(np.uint8).reshape(-1, 4)
    words[:, 4:9] = nodes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, NODE_SHIFT // 8 :]
    words[:, 9:] = place.view(np.uint8).reshape(-1, 2)
    offsets = (np.append(first, len(keys)) * WORD_BYTES).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(words)])
    return pa.RecordBatch.from_arrays([pa.array(block[first]), packed], names=["block", "words"])


def unpack_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, shortened node and place of every word in the blocks; the key includes the block's number."""
    _, offsets, data = batch.column("words").buffers()
    bounds = np.frombuffer(offsets, np.int32, batch.num_rows + 1, batch.column("words").offset * 4)
    words = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].reshape(-1, WORD_BYTES)
    wide = np.zeros((len(words), 3, 8), dtype=np.uint8)
    wide[:, 0, :4], wide[:, 1, :5], wide[:, 2, :2] = words[:, :4], words[:, 4:9], words[:, 9:]
    key, node, place = wide.view("<i8")[:, :, 0].T
    return np.repeat(batch.column("block").to_numpy().astype(np.int64) << 32, np.diff(bounds) // WORD_BYTES) | key, node, place


def _packed_words(width: int, percent: int) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for _, texts in slices(batches, "text"):
            values, bounds = shingle_sets(texts, width)
            keys, key_bounds, places = sketch_words(values, bounds, percent)
            held.append((keys, np.repeat(set_ids(values, bounds), np.diff(key_bounds)), places))
            if sum(len(h[0]) for h in held) >= HELD_WORDS:
                yield pack_words(*map(np.concatenate, zip(*held, strict=True)))
                held = []
        if held:
            yield pack_words(*map(np.concatenate, zip(*held, strict=True)))

    return run


def _shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that several nodes have, and how many do; blocks of one number follow each other."""

    def shared(key: np.ndarray, node: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((place, node, key))
        key, node, place = key[order], node[order], place[order]
        new_key = np.diff(key, prepend=-1) != 0
        new = new_key | (np.diff(node, prepend=-1) != 0)
        key, node, place, new_key = key[new], node[new], place[new], new_key[new]
        first = np.flatnonzero(new_key)
        often = np.repeat(np.diff(np.append(first, len(key))), np.diff(np.append(first, len(key))))
        use = often > 1
        return pa.RecordBatch.from_arrays([pa.array(x[use]) for x in (key, node, place, often)], names=["key", "short", "place", "often"])

    left = tuple(np.zeros(0, np.int64) for _ in range(3))
    for batch in batches:
        if not batch.num_rows:
            continue
        words = tuple(np.concatenate(x) for x in zip(left, unpack_words(batch), strict=True))
        whole = words[0] >> 32 != words[0][-1] >> 32
        left = tuple(x[~whole] for x in words)
        if whole.any():
            yield shared(*(x[whole] for x in words))
    if len(left[0]):
        yield shared(*left)


def _sets(width: int) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in slices(batches, "text"):
            values, bounds = shingle_sets(texts, width)
            ids = pa.array(set_ids(values, bounds).view(np.int64))
            fine = arrays(sift_sketches(values, bounds, FINE_LONGS), np.arange(len(texts) + 1) * FINE_LONGS)
            yield pa.RecordBatch.from_arrays([ids, fine, arrays(values, bounds)], names=["node", "fine", "shingles"])

    return run


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets, made again from the texts, reach the similarity."""
    pairs = keep(pairs, "candidate-pairs")
    used = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = keep(nodes.join(used, "node").select("text_id"), "candidate-texts")
    sets = keep(texts.join(wanted, "text_id", "left_semi").mapInArrow(_sets(width), "node bigint, fine array<bigint>, shingles array<bigint>"), "shingles")

    def ends_of(rows: DataFrame, column: str) -> DataFrame:
        for end, name in (("a", "left"), ("b", "right")):
            rows = rows.join(sets.select(F.col("node").alias(end), F.size("shingles").alias(f"n{end}"), F.col(column).alias(name)), end)
        return rows

    differing = F.aggregate(
        F.zip_with("left", "right", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x
    )
    near = ends_of(pairs, "fine").filter(differing * (100 + percent) <= (F.col("na") + F.col("nb")) * (100 - percent))
    near = keep(near.select("a", "b"), "sifted-pairs")
    shared = F.size(F.array_intersect("left", "right"))
    linked = ends_of(near, "shingles").filter(shared * 100 >= (F.col("na") + F.col("nb") - shared) * percent)
    return keep(linked.select("a", "b"), "links")


def _unconnected(words: DataFrame) -> DataFrame:
    """The rows (key, node, root) of sketch words whose nodes are in several components."""
    apart = words.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    return words.join(apart.select("key"), "key")


def _pairs_left(words: DataFrame) -> int:
    """How often two nodes of different components share a sketch word."""
    each = words.groupBy("key", "root").agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy("key")
    pairs = each.agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
    return int(pairs.agg(F.sum("pairs")).first()[0] or 0)


def _pairs_with_centres(words: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of each node and its sketch words' centres in other components that may link.

    Words differ in the order by which they choose their centre, so that the nodes of a large group meet several.
    A node meets the ``CENTRES`` of them that it shares most words with: pairs grow with the nodes, not with their words.
    """
    turn = F.struct(F.xxhash64("node", "root", F.pmod("key", F.lit(CENTRES))), "node", "root")
    centres = words.groupBy("key").agg(F.min(turn).alias("centre"))
    met = words.join(centres, "key").filter("root <> centre.root").groupBy("node", F.col("centre.node").alias("other")).count()
    nearest = Window.partitionBy("node").orderBy(F.desc("count"), "other")
    met = met.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= CENTRES)
    pairs = met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    for end in "ab":
        pairs = pairs.join(nodes.select(*[F.col(c).alias(name + end) for c, name in (("node", ""), ("n", "n"), ("sift", "sift"))]), end)
    return pairs.filter(_may_link(percent)).select("a", "b")


def _all_pairs(words: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs of nodes in different components that share a sketch word and may link."""
    rows = words.join(nodes.select("node", "n", "sift"), "node")
    left, right = (rows.select("key", *[F.col(c).alias(c + end) for c in rows.columns if c != "key"]) for end in "ab")
    pairs = left.join(right, "key").filter("nodea < nodeb and roota <> rootb").filter(_may_link(percent))
    return pairs.select(F.col("nodea").alias("a"), F.col("nodeb").alias("b")).distinct()


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, text_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links reach from the document,
    itself included. Words are runs of bytes outside ASCII white space with A-Z
    in lower case; a text of fewer than ``width`` words is one shingle, and a
    null or empty one has none and links with nothing. ``text_id`` is a hash of
    the id and text, which tells apart rows that repeat a doc_id. Null doc_ids
    count as no id: their component takes the smallest id that is not null, if any.
    """
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("text_id"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    signed = keep(
        texts.mapInArrow(
            _signatures(width), f"doc_id {id_type}, text_id bigint, n_shingles bigint, node bigint, sift array<bigint>"
        ),
        "signatures",
    )
    filled = signed.filter("n_shingles > 0")
    blocks = texts.mapInArrow(_packed_words(width, percent), "block int, words binary").repartition("block").sortWithinPartitions("block")
    found = keep(blocks.mapInArrow(_shared_words, "key bigint, short bigint, place bigint, often bigint"), "sketch-words")
    # A set leaves out the most common of its words, as many as it can do without. Linked sets still share the rarest
    # word that they have in common, so texts that share no more than a common passage don't meet.
    common = Window.partitionBy("short", "place").orderBy(F.desc("often"), "key")
    rare = found.withColumn("rank", F.row_number().over(common)).filter(F.col("rank") > F.col("place").bitwiseAND(1023))
    rare = keep(rare.select("short", "key"), "rare-words")
    short = F.shiftrightunsigned("node", NODE_SHIFT).alias("short")
    nodes = keep(
        filled.select("node", short, "text_id", F.col("n_shingles").alias("n"), "sift")
        .join(rare.select("short").distinct(), "short", "left_semi")
        .dropDuplicates(["node"]),
        "candidates",
    )
    rest = keep(_unconnected(rare.join(nodes.select("short", "node"), "short").select("key", "node", F.col("node").alias("root"))), "unconnected")

    links, roots, left = None, None, _pairs_left(rest)
    while left:
        linked = _verified(_pairs_with_centres(rest, nodes, percent), nodes, texts, width, percent)
        links = linked if links is None else links.unionByName(linked)
        roots = components(links)
        joined = rest.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        rest = keep(_unconnected(joined), "unconnected")
        before, left = left, _pairs_left(rest)
        # Another round is worth its while if there are far more pairs than words, and the last one saved some of them.
        if left <= 4 * rest.count() or left > 0.9 * before:
            break
    if left:
        more = _verified(_all_pairs(rest, nodes, percent), nodes, texts, width, percent)
        if not more.isEmpty():
            roots = components(links.unionByName(more))
    if roots is None:
        roots = rest.select("node", "root")

    ids = filled.groupBy("node").agg(F.min("doc_id").alias("low_id"))
    grouped = ids.join(roots, "node", "left").select("node", "low_id", F.coalesce("root", "node").alias("root"))
    lowest = grouped.groupBy("root").agg(F.min("low_id").alias("component_id"))
    named = grouped.join(lowest, "root").select("node", "component_id")
    return signed.join(named, "node", "left").select(
        "doc_id",
        "text_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
