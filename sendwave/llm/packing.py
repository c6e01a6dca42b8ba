"""Packs tokenized documents into training sequences of fixed length.

A document is its token ids and an end id. Longer ones than a sequence are cut
into whole sequences, the remainder first. All pieces are then packed into as
few sequences as can be found by a grouping genetic algorithm: a child takes
well-filled bins of one parent whole, drops the other parent's bins that repeat
any of their pieces, and places the pieces this displaces by best fit.

Pieces are dealt over groups of a set size by a hash, so no group grows with the
data. Each group is evolved on several islands, each in a task of its own; after
every epoch an island receives the best packing of its neighbour.

Null texts count as empty and take one place, for the end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sendwave.llm.pieces import PieceEncoder
from sendwave.llm.storage import keep
from sendwave.llm.text import slices
from sendwave.llm.token_automaton import byte_symbols

GROUP_PIECES = 16_384
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN = 12

PIECE_COLUMNS = "piece int, start bigint, length bigint, ids_crc32 bigint"


def _pieces(tokenizer_json: str, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        model = tokenizer.model
        special = {t.content.encode(): i for i, t in tokenizer.get_added_tokens_decoder().items()}
        printable = {b: c for c, b in byte_symbols().items()}

        def encode(word: bytes) -> bytes:
            ids = [special[word]] if word in special else [t.id for t in model.tokenize(word.decode("latin-1").translate(printable))]
            return np.array(ids, "<u4").tobytes()

        encoder = PieceEncoder(encode, next(iter(special), None))
        end = np.array([end_id], "<u4").tobytes()
        for batch, texts in slices(batches, "text"):
            values, codes, bounds = encoder(texts)
            codes, cuts = codes.tolist(), bounds.tolist()
            rows: list[tuple[int, int, int, int, int]] = []
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                ids = b"".join([values[c] for c in codes[a:b]]) + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for k, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    rows.append((i, k, low, high - low, zlib.crc32(ids[4 * low : 4 * high])))
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)), *map(pa.array, table[:, 2:].T.copy())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add ``items``, longest first, each to the fullest bin that it still fits into."""
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0
    for number, held in enumerate(bins):
        space = capacity - sum([lengths[i] for i in held])
        by_space[space].append(number)
        spaces |= 1 << space
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
            bins[number].append(item)
        else:
            space, number = capacity, len(bins)
            bins.append([item])
        by_space[space - length].append(number)
        spaces |= 1 << (space - length)
    return bins


def fitness(lengths: list[int], bins: list[list[int]], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then the more unevenly filled ones, which leave room to empty a bin."""
    return -len(bins), sum([(sum([lengths[i] for i in b]) / capacity) ** 2 for b in bins])


def crossover(lengths: list[int], giver: list[list[int]], taker: list[list[int]], capacity: int, rng: np.random.Generator) -> list[list[int]]:
    """A child with some well-filled bins of ``giver`` and what they leave whole of ``taker``."""
    filled = [b for b in giver if sum([lengths[i] for i in b]) == capacity] or giver
    injected = [filled[i] for i in np.flatnonzero(rng.random(len(filled)) < 0.3)]
    taken = {i for b in injected for i in b}
    kept, displaced = [], []
    for held in taker:
        if taken.isdisjoint(held):
            kept.append(list(held))
        else:
            displaced += [i for i in held if i not in taken]
    # Loosely filled bins are opened as well: their pieces may now close gaps elsewhere.
    loose = [b for b in kept if sum([lengths[i] for i in b]) < capacity * 0.98]
    tight = [b for b in kept if sum([lengths[i] for i in b]) >= capacity * 0.98]
    return best_fit(lengths, displaced + [i for b in loose for i in b], [list(b) for b in injected] + tight, capacity)


def evolve(lengths: list[int], elite: list[list[int]] | None, capacity: int, seed: int) -> list[list[int]]:
    """The best packing that one island finds in an epoch, beginning with a neighbour's best if given."""
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)
    population = [elite] if elite else [best_fit(lengths, list(range(len(lengths))), [], capacity)]
    while len(population) < POPULATION and len(population[0]) > least:
        # Other beginnings: a random part is placed first, so the rest finds other gaps.
        order = rng.permutation(len(lengths)).tolist()
        part = len(order) // 4
        population.append(best_fit(lengths, order[part:], best_fit(lengths, order[:part], [], capacity), capacity))
    scored = sorted(((fitness(lengths, p, capacity), n, p) for n, p in enumerate(population)), reverse=True)
    for child in range(CHILDREN):
        if -scored[0][0][0] <= least:
            break
        a, b = rng.permutation(len(scored))[:2] if len(scored) > 1 else (0, 0)
        made = crossover(lengths, scored[a][2], scored[b][2], capacity, rng)
        scored = sorted([*scored, (fitness(lengths, made, capacity), POPULATION + child, made)], reverse=True)[:POPULATION]
    return scored[0][2]


def _bin_numbers(bins: list[list[int]], n: int) -> bytes:
    numbers = np.zeros(n, dtype=np.int32)
    for number, held in enumerate(bins):
        numbers[held] = number
    return numbers.tobytes()


def _bins(numbers: bytes) -> list[list[int]]:
    bins: dict[int, list[int]] = {}
    for item, number in enumerate(np.frombuffer(numbers, np.int32).tolist()):
        bins.setdefault(number, []).append(item)
    return list(bins.values())


def _epoch(capacity: int, epoch: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            packed, used = [], []
            for row in frame.itertuples():
                lengths = np.asarray(row.lengths).tolist()
                elite = _bins(row.elite) if row.elite else None
                best = evolve(lengths, elite, capacity, hash((int(row.group), int(row.island), epoch)) & 0xFFFFFFFF)
                packed.append(_bin_numbers(best, len(lengths)))
                used.append(len(best))
            yield frame[["group", "island"]].assign(elite=packed, used=used)

    return run


def _placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            number, lengths = np.frombuffer(row.elite, np.int32), np.asarray(row.lengths)
            order = np.argsort(number, kind="stable")
            before = np.cumsum(lengths[order]) - lengths[order]
            first = np.searchsorted(number[order], number[order])
            yield pd.DataFrame({
                "row": np.asarray(row.rows)[order],
                "sequence_id": (int(row.group) << 32) + number[order].astype(np.int64),
                "offset": before - before[first],
            })


def pack(documents: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    pieces = documents.select("doc_id", "text").mapInArrow(_pieces(tokenizer_json, capacity, end_id), f"doc_id {kind}, {PIECE_COLUMNS}")
    pieces = keep(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    # Whole sequences need no packing; the row number doubles as a sequence number below every group's.
    whole = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long")}
    )
    parts = pieces.filter(F.col("length") < capacity)
    n_groups = -(-parts.count() // GROUP_PIECES) or 1
    item = F.struct("row", F.col("length").cast("int").alias("length"))
    groups = parts.groupBy(F.pmod(F.xxhash64("row"), F.lit(n_groups)).alias("group")).agg(F.sort_array(F.collect_list(item)).alias("items"))
    groups = keep(groups.select("group", F.col("items.row").alias("rows"), F.col("items.length").alias("lengths")), "packing-groups")
    elites = groups.select("group", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])).alias("island"), F.lit(None).cast("binary").alias("elite"))
    for epoch in range(EPOCHS):
        tasks = groups.select("group", "lengths").join(elites.select("group", "island", "elite"), "group")
        tasks = tasks.repartition(n_groups * ISLANDS, "group", "island")
        evolved = keep(tasks.mapInPandas(_epoch(capacity, epoch), "group bigint, island int, elite binary, used int"), "packings")
        elites = evolved.withColumn("island", (F.col("island") + 1) % ISLANDS)
    best = evolved.groupBy("group").agg(F.min(F.struct("used", "island", "elite")).alias("b")).select("group", "b.elite")
    placed = groups.join(best, "group").mapInPandas(_placed, "row bigint, sequence_id bigint, offset bigint")
    return parts.join(placed, "row").unionByName(whole).drop("row")
