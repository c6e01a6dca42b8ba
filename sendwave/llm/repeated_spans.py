"""Removes passages that already stand elsewhere in the corpus.

Texts are cut into sentences, and every run of consecutive sentences is hashed:
from each sentence on, as many as are needed for ``min_words`` words, two at
least. Runs of all documents are brought together by hash, in one shuffle. The first
place of a run, by doc_id and position, stays; sentences that any other place of it
covers go.

A sentence ends at a word that ends in . ! or ?, or at a line's end. One of more
than ``LONGEST`` words is cut further, where a hash of two neighbouring words is
the smallest among ``LONGEST`` in a row. The words around a cut alone decide on
it, so equal passages are cut alike wherever they begin. Words are compared with
A-Z in lower case and white space ignored.

Null texts stay null and empty ones empty; rows that repeat both doc_id and text
count as one document, so both keep what one keeps. All columns are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendwave.llm.storage import keep
from sendwave.llm.text import LOWER_CODES, Spans, Texts, mix, run_hashes, slices

LONGEST = 8
ENDINGS = b".!?"


def _smallest_nearby(values: np.ndarray) -> np.ndarray:
    """Which values are the smallest of any ``LONGEST`` in a row; those with a zero among them do not count."""
    if len(values) < LONGEST:
        return np.zeros(len(values), dtype=bool)
    low = np.lib.stride_tricks.sliding_window_view(values, LONGEST).min(axis=1)
    low = np.pad(low, LONGEST - 1)
    return (values > 0) & (np.lib.stride_tricks.sliding_window_view(low, LONGEST).max(axis=1) == values)


def sentences(texts: Texts, words: Spans, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every sentence, and the sentence bounds of each document; ``hashes`` are the words'."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    stop = np.isin(texts.data[words.end - 1], np.frombuffer(ENDINGS, np.uint8))
    newline = np.concatenate(([0], np.cumsum(texts.data == 10)))[words.start]
    begins = np.zeros(len(words), dtype=bool)
    begins[1:] = stop[:-1] | (newline[1:] > newline[:-1])
    begins[words.bounds[:-1][words.counts > 0]] = True
    pairs = mix(hashes ^ (np.roll(hashes, 1) << np.uint64(1))) | np.uint64(1)
    pairs[begins] = 0
    first = np.flatnonzero(begins | _smallest_nearby(pairs))
    return first, np.searchsorted(first, words.bounds)


def runs(words: Spans, first: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(sentence, sentence after the last) of the run that begins at each sentence, where it is long enough."""
    begin = np.append(first, len(words))
    at = np.arange(len(first))
    end = np.maximum(np.searchsorted(begin, first + min_words), at + 2)
    fits = end <= np.repeat(bounds[1:], np.diff(bounds))
    return at[fits], end[fits]


def _spans(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            words = texts.spans()
            hashes = texts.hashes(words, LOWER_CODES)
            first, bounds = sentences(texts, words, hashes)
            at, end = runs(words, first, bounds, min_words)
            begin = np.append(first, len(words))
            hashes = run_hashes(hashes, begin[at], begin[end])
            doc = np.repeat(np.arange(len(texts)), np.diff(bounds))[at]
            # The text's id in the upper half keeps rows apart that share a doc_id.
            place = (np.asarray(batch.column("text_id"))[doc] << 32) | (at - bounds[doc])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("doc_id").take(pa.array(doc)), pa.array(place)],
                names=["span", "doc_id", "place"],
            )

    return run


def _without_spans(min_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            words = texts.spans()
            first, bounds = sentences(texts, words, texts.hashes(words, LOWER_CODES))
            at, end = runs(words, first, bounds, min_words)
            last = np.zeros(len(first), dtype=np.int64)
            last[at] = end
            begin = np.append(words.start[first], len(texts.data)).tolist()
            kept, removed = [], []
            for i, (text, places) in enumerate(zip(batch.column("text"), batch.column("places"), strict=True)):
                if not places.is_valid:
                    kept.append(text.as_py())
                    removed.append(0)
                    continue
                low, high = int(bounds[i]), int(bounds[i + 1])
                edge = np.zeros(high - low + 1, dtype=np.int64)
                start = np.asarray(places.values) + low
                np.add.at(edge, start - low, 1)
                np.add.at(edge, last[start] - low, -1)
                gone = np.cumsum(edge[:-1]) > 0
                stays = [
                    texts.data[begin[s] : begin[s + 1] if s + 1 < high else texts.bounds[i + 1]].tobytes()
                    for s in (np.flatnonzero(~gone) + low).tolist()
                ]
                kept.append(b"".join(stays).decode("utf-8", "replace").rstrip())
                removed.append(int(gone.sum()))
            columns = [batch.column(n) for n in batch.schema.names if n not in ("text", "places")]
            names = [n for n in batch.schema.names if n not in ("text", "places")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(kept, pa.string()), pa.array(removed, pa.int64())], names=[*names, "text", "n_removed"]
            )

    return run


def later_places(spans: DataFrame) -> DataFrame:
    """All places of each span but its first by (doc_id, place); rows that repeat a place rank like it."""
    order = Window.partitionBy("span").orderBy("doc_id", "place")
    return spans.withColumn("rank", F.rank().over(order)).filter("rank > 1").drop("rank")


def remove_repeated_spans(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """The documents with repeated passages cut out of ``text``, and ``n_removed``, the sentences cut."""
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").bitwiseAND(F.lit(0x7FFFFFFF)).alias("text_id"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    spans = texts.mapInArrow(_spans(min_words), f"span bigint, doc_id {kind}, place bigint")
    cuts = later_places(spans).select(
        F.col("doc_id").alias("cut_doc"),
        F.shiftright("place", 32).alias("cut_text"),
        F.col("place").bitwiseAND(F.lit(0xFFFFFFFF)).alias("at"),
    )
    cuts = keep(cuts.groupBy("cut_doc", "cut_text").agg(F.collect_set("at").alias("places")), "repeated-spans")

    own = [c for c in documents.columns if c not in ("text", "places", "n_removed")]
    rows = documents.select(*own, "text", F.xxhash64("doc_id", "text").bitwiseAND(F.lit(0x7FFFFFFF)).alias("cut_text"))
    joined = rows.join(cuts, (F.col("doc_id").eqNullSafe(F.col("cut_doc"))) & (rows["cut_text"] == cuts["cut_text"]), "left")
    joined = joined.select(*own, "text", "places")
    schema = documents.select(*own, "text").schema.add("n_removed", "long")
    order = documents.columns if "n_removed" in documents.columns else [*documents.columns, "n_removed"]
    return joined.mapInArrow(_without_spans(min_words), schema).select([c for c in order if c != "places"])
