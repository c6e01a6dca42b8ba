"""Packs documents into training sequences together with texts on the same matter.

Each shard of the corpus has a BM25 index over its words. A seed document fills
its sequence first; then the index returns the best matching documents that are
still unused, and they fill it in turn. The one that no longer fits is cut, and
what is left of it is the next seed, so only the end of a shard leaves a gap.
That rest is cut into sequences whose lengths are powers of two, which need no
padding.

Documents come to their shards in order of a min-hash of their words, so that a
shard holds related texts. A shard ends at a set number of tokens, whatever the
size of the corpus, and index and documents of one shard are all that a task
holds at a time.

Null texts count as empty and take one place, for the end id. A document longer
than a shard makes a shard of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sendwave.llm.pieces import PieceEncoder
from sendwave.llm.storage import keep
from sendwave.llm.text import mix, slices
from sendwave.llm.token_automaton import byte_symbols

SHARD_TOKENS = 1_000_000
# The usual BM25 constants: how soon repeats of a word stop to count, and how much length counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

PLACED = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"

Batches = Iterator[pa.RecordBatch]


def _tokenize(tokenizer_json: str, end_id: int, kept_as: str) -> Callable[[Batches], Batches]:
    """Token ids of every text with its end id, and the least hash of its pieces."""

    def run(batches: Batches) -> Batches:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = tokenizer.model
        special = {t.content.encode(): i for i, t in tokenizer.get_added_tokens_decoder().items()}
        printable = {b: c for c, b in byte_symbols().items()}

        def encode(word: bytes) -> bytes:
            ids = [special[word]] if word in special else [t.id for t in model.tokenize(word.decode("latin-1").translate(printable))]
            return np.array(ids, kept_as).tobytes()

        encoder = PieceEncoder(encode, next(iter(special), None))
        end = np.array([end_id], kept_as).tobytes()
        for batch, texts in slices(batches, "text"):
            values, codes, bounds = encoder(texts)
            hashes = np.array([zlib.crc32(v) for v in values] + [0xFFFFFFFF], dtype=np.int64)
            least = np.minimum.reduceat(hashes[np.append(codes, len(values))], bounds[:-1])
            least[bounds[:-1] == bounds[1:]] = hashes[-1]
            codes, cuts = codes.tolist(), bounds.tolist()
            ids = [b"".join([values[c] for c in codes[a:b]]) + end for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(least), pa.array(ids, pa.binary())], names=["doc_id", "likeness", "ids"]
            )

    return run


def word_starts(tokenizer_json: str) -> bytes:
    """For each token id, whether it begins a word: it opens with white space."""
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    flags = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    spaces = tuple(symbol for symbol, byte in byte_symbols().items() if byte in b" \t\n\v\f\r")
    flags[[i for token, i in vocabulary.items() if token.startswith(spaces)]] = True
    return flags.tobytes()


class Index:
    """BM25 over the words of one shard's documents."""

    def __init__(self, ids: list[np.ndarray], starts: np.ndarray):
        self.size = len(ids)
        tokens, bounds = np.concatenate(ids), np.cumsum([0] + [len(i) for i in ids])
        begins = starts[tokens]
        begins[bounds[:-1]] = True
        first = np.flatnonzero(begins)
        place = np.arange(len(tokens)) - np.repeat(first, np.diff(np.append(first, len(tokens))))
        words = np.add.reduceat(mix(tokens.astype(np.uint64) | (place.astype(np.uint64) << np.uint64(32))), first)
        doc = np.searchsorted(bounds, first, side="right") - 1
        # One posting per word and document, ordered by word.
        terms = np.unique(words, return_inverse=True)[1].astype(np.int64)
        postings, often = np.unique(terms * self.size + doc, return_counts=True)
        term, self.doc = postings // self.size, postings % self.size
        self.bounds = np.searchsorted(term, np.arange(term[-1] + 2))
        held = np.diff(self.bounds)
        # A word in more than half of the documents tells nothing and weighs nothing.
        rarity = np.maximum(np.log((self.size - held + 0.5) / (held + 0.5)), 0)
        length = np.bincount(doc, minlength=self.size)
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / length.mean())
        self.weight = rarity[term] * often * (SATURATION + 1) / (often + norm[self.doc])
        by_doc = np.argsort(self.doc, kind="stable")
        telling = by_doc[rarity[term[by_doc]] > 0]
        self.terms = term[telling]
        self.term_bounds = np.searchsorted(self.doc[telling], np.arange(self.size + 1))

    def scores(self, seed: int) -> np.ndarray:
        """How well every document of the shard matches the seed's words."""
        terms = self.terms[self.term_bounds[seed] : self.term_bounds[seed + 1]]
        low, many = self.bounds[terms], self.bounds[terms + 1] - self.bounds[terms]
        at = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
        return np.bincount(self.doc[at], self.weight[at], self.size)


def fill(lengths: list[int], scores: Callable[[int], np.ndarray], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length); every one is full but for the last ones, of powers of two."""
    unused = np.ones(len(lengths), dtype=bool)
    sequences: list[list[tuple[int, int, int]]] = []
    held: list[tuple[int, int, int]] = []
    space, following = capacity, 0

    def place(doc: int, start: int) -> int:
        """Add what fits of a document; return where its rest starts."""
        nonlocal held, space
        length = min(space, lengths[doc] - start)
        held.append((doc, start, length))
        space -= length
        if not space:
            sequences.append(held)
            held, space = [], capacity
        return start + length

    while following < len(lengths):
        if not unused[following]:
            following += 1
            continue
        seed, start = following, 0
        unused[seed] = False
        while start < lengths[seed]:
            start = place(seed, start)
            if start < lengths[seed] or not held:
                continue
            # The seed is used up and leaves space: its best matches fill it.
            match = np.where(unused, scores(seed), -1.0)
            for found in np.argsort(-match, kind="stable").tolist():
                if match[found] < 0 or not held:
                    break
                unused[found] = False
                rest = place(found, 0)
                if rest < lengths[found]:
                    seed, start = found, rest
    while held:
        # The rest of the shard, in sequences of falling powers of two.
        total = sum(length for _, _, length in held)
        room, part, left = 1 << (total.bit_length() - 1), [], []
        for doc, start, length in held:
            taken = min(room, length)
            room -= taken
            if taken:
                part.append((doc, start, taken))
            if taken < length:
                left.append((doc, start + taken, length - taken))
        sequences.append(part)
        held = left
    return sequences


def _pack(starts: bytes, capacity: int, shard_tokens: int, kept_as: str) -> Callable[[Batches], Batches]:
    width = np.dtype(kept_as).itemsize

    def packed(documents: pa.Table, number: int) -> pa.RecordBatch:
        ids = [np.frombuffer(i.as_buffer(), kept_as).astype("<u4") for i in documents.column("ids")]
        lengths = [len(i) for i in ids]
        rows = [
            (doc, start, length, zlib.crc32(ids[doc][start : start + length].tobytes()), lengths[doc], number + n, offset)
            for n, pieces in enumerate(fill(lengths, Index(ids, np.frombuffer(starts, bool)).scores, capacity))
            for (doc, start, length), offset in zip(pieces, np.cumsum([0] + [p[2] for p in pieces]).tolist())
        ]
        columns = np.array(rows, dtype=np.int64).T.copy()
        doc_ids = documents.column("doc_id").combine_chunks().take(pa.array(columns[0]))
        return pa.RecordBatch.from_arrays(
            [doc_ids, *map(pa.array, columns[1:])],
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
        )

    def run(batches: Batches) -> Batches:
        number, held, tokens = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            sizes = np.asarray([len(i.as_buffer()) // width for i in batch.column("ids")])
            start = 0
            for stop, size in enumerate(sizes.tolist(), 1):
                tokens += size
                if tokens >= shard_tokens:
                    held.append(batch.slice(start, stop - start))
                    out = packed(pa.Table.from_batches(held), number)
                    yield out
                    number, held, tokens, start = number + out.num_rows, [], 0, stop
            if start < batch.num_rows:
                held.append(batch.slice(start))
        if held:
            yield packed(pa.Table.from_batches(held), number)

    return run


def pack(
    documents: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    starts = word_starts(tokenizer_json)
    # Two bytes an id halve what is written and shuffled, where the vocabulary allows it.
    kept_as = "<u2" if max(len(starts), end_id + 1) <= 1 << 16 else "<u4"
    tokens = documents.select("doc_id", "text").mapInArrow(
        _tokenize(tokenizer_json, end_id, kept_as), f"doc_id {kind}, likeness bigint, ids binary"
    )
    tokens = keep(tokens.withColumn("row", F.monotonically_increasing_id()), "tokens")
    total = tokens.agg(F.sum(F.length("ids") / np.dtype(kept_as).itemsize)).first()[0] or 0
    # The row number splits texts of one likeness, such as thousands of copies, over several tasks.
    order = ["likeness", "row"]
    tasks = max(1, round(total / (4 * shard_tokens)))
    spread = tokens.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("doc_id", "ids")
    return spread.mapInArrow(_pack(starts, capacity, shard_tokens, kept_as), f"doc_id {kind}, {PLACED}")
