"""Byte-pair encoding by a backtracking search over a vocabulary's tokens.

Of all ways to spell a word in tokens, the merges produce exactly one: that in
which every two neighbours may stand side by side. Encoding tries the longest
token first, then shorter ones, and takes the last token back where none fits.
Decoding writes out the tokens' bytes.

Two tokens may be neighbours if no merge would have joined across their border
before they were made. That is found by unwinding the merges that made them, once
per pair, and remembered.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from sendwave.llm.pieces import PieceEncoder
from sendwave.llm.text import slices

START = -1
SHORT_SIZES = (3, 2, 1)


@lru_cache(maxsize=1)
def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton:
    """Which tokens of a byte-level BPE vocabulary, in the ``tokenizers`` JSON format, may follow which."""

    def __init__(self, tokenizer_json: str):
        held = json.loads(tokenizer_json)
        symbols = byte_symbols()
        vocabulary = held["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in held["added_tokens"]}
        self.labels = {i: bytes(symbols[c] for c in t) for t, i in vocabulary.items() if i not in self.special.values()}
        self.labels |= {i: t for t, i in self.special.items()}
        self._ids = {label: i for i, label in self.labels.items() if label not in self.special}
        # Lengths of the tokens that begin with the same four bytes, longest first.
        sizes: dict[bytes, set[int]] = {}
        for label in self._ids:
            if len(label) > 3:
                sizes.setdefault(label[:4], set()).add(len(label))
        self._sizes = {k: (*sorted(v, reverse=True), *SHORT_SIZES) for k, v in sizes.items()}
        # For each token: the step that made it, and its two parts.
        self._made: dict[int, tuple[int, int, int]] = {}
        self._step: dict[tuple[int, int], int] = {}
        self._arcs: dict[tuple[int, int], bool] = {}
        for step, merge in enumerate(held["model"]["merges"]):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            self._step[vocabulary[u], vocabulary[v]] = step
            self._made.setdefault(vocabulary[u + v], (step, vocabulary[u], vocabulary[v]))

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token that led to ``state``."""
        if state == START:
            return True
        known = self._arcs.get((state, token))
        if known is None:
            known = self._arcs[state, token] = self._unwind(state, token)
        return known

    def _unwind(self, left: int, right: int) -> bool:
        before = len(self._step) + 1
        byte = (-1, 0, 0)
        while True:
            if self._step.get((left, right), before) < before:
                return False
            made_left, made_right = self._made.get(left, byte), self._made.get(right, byte)
            if made_left[0] < 0 and made_right[0] < 0:
                return True
            if made_right[0] >= made_left[0]:
                before, right = made_right[0] + 1, made_right[1]
            else:
                before, left = made_left[0], made_left[2]

    def encode(self, word: bytes) -> list[int]:
        """The word's token ids: the only spelling whose neighbours may all stand side by side."""
        if word in self.special:
            return [self.special[word]]
        ids, arcs, sizes_of = self._ids, self._arcs, self._sizes
        path: list[int] = []
        at, end, state = 0, len(word), START
        below = end + 1
        while at < end:
            for size in sizes_of.get(word[at : at + 4], SHORT_SIZES):
                if size < below and at + size <= end:
                    token = ids.get(word[at : at + size])
                    if token is not None:
                        arc = arcs.get((state, token))
                        if arc or arc is None and self.has_arc(state, token):
                            path.append(token)
                            state = token
                            at += size
                            below = end + 1
                            break
            else:
                # No token may follow here: take back the last token and try a shorter one.
                below = len(self.labels[path.pop()])
                at -= below
                state = path[-1] if path else START
        return path

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.labels.__getitem__, ids))


def _round_trip(tokenizer_json: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TokenAutomaton(tokenizer_json)

        def piece(word: bytes) -> tuple[int, bytes, bytes]:
            ids = automaton.encode(word)
            return len(ids), ",".join(map(str, ids)).encode(), automaton.decode(ids)

        encoder = PieceEncoder(piece, next(iter(automaton.special), None))
        for batch, texts in slices(batches, "text"):
            values, codes, bounds = encoder(texts)
            numbers, ids, words = (list(x) for x in zip(*values, strict=True)) if values else ([], [], [])
            codes, cuts = codes.tolist(), bounds.tolist()
            counts, id_hashes, text_hashes = [], [], []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                part = codes[a:b]
                counts.append(sum([numbers[c] for c in part]))
                id_hashes.append(hashlib.sha256(b",".join([ids[c] for c in part])).hexdigest())
                text_hashes.append(hashlib.sha256(b"".join([words[c] for c in part])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()), pa.array(text_hashes, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def encode_and_decode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256``
    the decoded bytes. Null texts count as empty: no ids. Repeated rows each get
    a row of their own.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _round_trip(tokenizer_json), f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )


def token_ids(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids) of every text."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TokenAutomaton(tokenizer_json)
        encoder = PieceEncoder(automaton.encode, next(iter(automaton.special), None))
        for batch, texts in slices(batches, "text"):
            values, codes, bounds = encoder(texts)
            codes, cuts = codes.tolist(), bounds.tolist()
            rows = [[i for c in codes[a:b] for i in values[c]] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")
