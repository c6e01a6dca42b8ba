"""Splits texts into the pieces that byte-level BPE encodes one by one.

The usual byte-level split takes contractions, runs of letters, of digits or of
other signs, each with one space before it, and runs of white space. Here it is
found for megabytes of text at once from the class of every character, and each
distinct piece is handed to the encoder once.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd

from sendwave.llm.text import Spans, Texts

LETTERS, NUMBERS, SIGNS, SPACES = range(4)
# Characters with the Unicode property White_Space.
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_PIECES = 600_000


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    kinds = {"L": LETTERS, "N": NUMBERS}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], SIGNS) for c in range(0x110000)], dtype=np.uint8)
    table[WHITE] = SPACES
    return table


def split_pieces(texts: Texts, special: bytes | None = None) -> Spans:
    """Every piece of every text, end to end; ``special`` stands alone wherever it occurs."""
    begins_char = (texts.data & 0xC0) != 0x80
    at = np.flatnonzero(begins_char)
    chars = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(chars)
    fresh = np.zeros(n + 3, dtype=bool)
    fresh[np.searchsorted(at, texts.bounds)] = True
    whole: list[int] = []
    if special:
        raw, found = texts.data.tobytes(), -len(special)
        while (found := raw.find(special, found + len(special))) >= 0:
            doc = np.searchsorted(texts.bounds, found, side="right")
            if found + len(special) <= texts.bounds[doc]:
                first = int(np.searchsorted(at, found))
                whole.append(first)
                fresh[[first, first + len(special)]] = True
    kind = np.full(n + 1, SPACES, dtype=np.uint8)
    kind[:n] = character_classes()[chars]
    space = kind == SPACES
    start = fresh[: n + 1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # A space joins the run after it, so the run does not begin at its own first character.
    joined = np.zeros(n + 1, dtype=bool)
    joined[1:n] = (chars[:-1] == 32) & ~space[1:n] & ~fresh[1:n]
    start &= ~joined
    # The last white space before other text is a piece, or the beginning of one.
    start[: n - 1] |= space[: n - 1] & ~space[1:n] & ~fresh[1:n]
    # Contractions: an apostrophe that begins a piece, with its letters.
    quote = np.flatnonzero((chars == 39) & start[:n])
    if len(quote):
        after = np.concatenate((chars, np.zeros(3, np.uint32)))
        one, two = after[quote + 1], after[quote + 2]
        one = np.where(fresh[quote + 1], 0, one)
        two = np.where(fresh[quote + 2], 0, two)
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        for marks, length in ((quote[short], 2), (quote[long], 3)):
            start[marks + 1] = False
            end = marks + length
            end = end[end < n]
            start[end[~space[end]]] = True
    for first in whole:
        start[first + 1 : first + len(special)] = False
        start[first] = True
    begin = at[np.flatnonzero(start[:n])]
    end = np.append(begin[1:], len(texts.data)) if len(begin) else begin
    return Spans(begin, end, np.searchsorted(begin, texts.bounds))


class PieceEncoder:
    """Encodes texts piece by piece and remembers what it has encoded.

    ``encode`` turns the bytes of one piece into its value, any bytes object.
    """

    def __init__(self, encode: Callable[[bytes], bytes], special: bytes | None = None):
        self._encode, self._special = encode, special
        self._known: dict[int, bytes] = {}

    def __call__(self, texts: Texts) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Values of the distinct pieces, the value's number for every piece, and the texts' piece bounds."""
        pieces = split_pieces(texts, self._special)
        codes, distinct = pd.factorize(texts.hashes(pieces))
        known = self._known
        if len(known) > CACHED_PIECES:
            known.clear()
        keys = distinct.tolist()
        values = [known.get(k) for k in keys]
        missing = [i for i, v in enumerate(values) if v is None]
        if missing:
            first = np.zeros(len(keys), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            starts, ends = pieces.start[first].tolist(), pieces.end[first].tolist()
            raw, encode = texts.data.tobytes(), self._encode
            for i in missing:
                values[i] = known[keys[i]] = encode(raw[starts[i] : ends[i]])
        return values, codes, pieces.bounds
