"""Toxicity scores from the nearest labelled texts by TF-IDF cosine.

A bounded sample of labelled texts serves as the examples. All their words are
terms; those that speak for the toxic label weigh more, by how much their
presence in the examples tells about it. Every document is compared with all
examples exactly. Terms that many examples hold lie in a matrix, the others in
an inverted index. The nearest examples vote with the square of their
similarity, each label as much as its share of the labelled texts. The share of
toxic votes, drawn a little towards the label's own share, is the score.

Null texts count as empty. A text without any term gets the label's share as its
score. Ties in similarity go to the example with the smaller doc_id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwave.llm.near_duplicates import shingle_sets
from sendwave.llm.storage import keep
from sendwave.llm.text import LOWER_CODES, Texts, arrays, slices

# Examples taken of each label, at most: the only place where rows are sampled.
EXAMPLES_PER_LABEL = 2000
NEIGHBOURS = 15
# A term that more than one in so many examples hold has a row of the matrix.
COMMON = 50
# Texts compared with all examples at once.
ROWS = 64
# Weight of the base share against the neighbours' votes.
BASE_WEIGHT = 0.02

# Letters, and every byte of a character outside ASCII.
LETTER = np.zeros(256, dtype=bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True


@dataclass
class Examples:
    """The labelled examples, each a vector of length 1 over all their words."""

    terms: np.ndarray  # sorted term hashes
    weight: np.ndarray  # of each term: idf times what it tells about the label
    row: np.ndarray  # of each term in ``common``, or -1
    common: np.ndarray  # common terms x examples
    bounds: np.ndarray  # postings of term i: bounds[i] .. bounds[i + 1], none for common terms
    holder: np.ndarray
    held: np.ndarray
    toxic: np.ndarray
    vote: np.ndarray  # labelled texts that each example stands for
    doc_ids: np.ndarray
    base: float


def term_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term hash, occurrences) of every distinct word of every text."""
    words = texts.spans(LETTER)
    hashes, doc = texts.hashes(words, LOWER_CODES), words.doc
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    return doc[at], hashes[at], np.diff(np.append(at, len(hashes)))


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in slices(batches, "text"):
        doc, terms, counts = term_counts(texts)
        bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
        values, ends = shingle_sets(texts, 5)
        family = np.zeros(len(texts), dtype=np.uint64)
        filled = np.diff(ends) > 0
        family[filled] = np.minimum.reduceat(values, ends[:-1][filled]) if len(values) else 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("toxic"),
                pa.array(family.view(np.int64)),
                arrays(terms, bounds),
                arrays(counts.astype(np.int64), bounds),
            ],
            names=["doc_id", "toxic", "family", "terms", "counts"],
        )


def learn(documents: DataFrame, labels: DataFrame) -> Examples:
    """Build the index from documents that ``labels(doc_id, toxic)`` marks 0 or 1.

    At most ``EXAMPLES_PER_LABEL`` of each label are used, those with the
    smallest hash of their id, and of near copies (equal smallest shingle hash)
    only one. Repeated labels of a document count as toxic if
    any is.
    """
    marked = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [marked.filter(F.col("toxic") == y).orderBy(*order).limit(EXAMPLES_PER_LABEL) for y in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    found = documents.select("doc_id", "text").join(sample, "doc_id").dropDuplicates(["doc_id"])
    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = found.select("doc_id", "toxic", "text").mapInArrow(
        _example_terms, f"doc_id {kind}, toxic int, family bigint, terms array<bigint>, counts array<bigint>"
    )
    # Copies of one text would make each of its words look telling and vote many times.
    one_each = counted.groupBy("family").agg(F.min(F.struct("doc_id", "toxic", "terms", "counts")).alias("e"))
    examples = keep(one_each.select("e.*"), "toxicity-examples")
    rows = examples.orderBy("doc_id").toArrow().combine_chunks()
    shares = {r["toxic"]: r["n"] for r in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    return index(rows, shares.get(0, 0), shares.get(1, 0))


def told(toxic: np.ndarray, n: np.ndarray, all_toxic: int, total: int) -> np.ndarray:
    """Log-likelihood ratio of terms with the toxic label, 0 for those that do not speak for it.

    ``toxic`` of the ``n`` examples that hold a term are toxic, as are ``all_toxic`` of ``total``.
    """
    share = all_toxic / max(total, 1)

    def part(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return observed * np.log(np.where(observed > 0, observed, 1) / np.where(observed > 0, expected, 1))

    rest, rest_toxic = total - n, all_toxic - toxic
    ratio = part(toxic, n * share) + part(n - toxic, n * (1 - share)) + part(rest_toxic, rest * share) + part(rest - rest_toxic, rest * (1 - share))
    return np.where(toxic > n * share, 2 * np.maximum(ratio, 0), 0.0)


def index(rows: pa.Table, n_clean: int, n_toxic: int) -> Examples:
    """The index of examples (doc_id, toxic, terms, counts), taken from so many labelled texts of either label."""
    size = len(rows)
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    holder = np.repeat(np.arange(size), pc.list_value_length(rows["terms"]).to_numpy())
    terms, term = np.unique(pc.list_flatten(rows["terms"]).to_numpy().view(np.uint64), return_inverse=True)
    counts = pc.list_flatten(rows["counts"]).to_numpy()
    n = np.bincount(term, minlength=len(terms))
    ratio = told(np.bincount(term, weights=toxic[holder], minlength=len(terms)), n, int(toxic.sum()), size)
    weight = (np.log((1 + size) / (1 + n)) + 1) * (1 + ratio)
    held = (1 + np.log(counts)) * weight[term]
    held /= np.sqrt(np.bincount(holder, weights=held**2, minlength=size))[holder]

    is_common = n * COMMON > size
    row = np.where(is_common, np.cumsum(is_common) - 1, -1)
    common = np.zeros((int(is_common.sum()), size))
    inside = is_common[term]
    common[row[term[inside]], holder[inside]] = held[inside]
    order = np.flatnonzero(~inside)
    order = order[np.argsort(term[order], kind="stable")]
    bounds = np.concatenate(([0], np.cumsum(np.where(is_common, 0, n))))
    # The sample holds as many of either label as there are, so weigh back to the labels' own shares.
    stands_for = np.array([n_clean, n_toxic]) / np.maximum(np.bincount(toxic, minlength=2), 1)
    base = (n_toxic + 0.5) / (n_clean + n_toxic + 2)
    vote = stands_for[toxic] / max(stands_for.max(), 1)
    return Examples(terms, weight, row, common, bounds, holder[order], held[order], toxic, vote, rows["doc_id"].to_numpy(), base)


def similarities(doc: np.ndarray, term: np.ndarray, tf: np.ndarray, n_rows: int, examples: Examples) -> np.ndarray:
    """Cosine of each of ``n_rows`` texts, given as (text, term, weight), with every example."""
    size = len(examples.toxic)
    row = examples.row[term]
    is_common = row >= 0
    dense = np.zeros((n_rows, len(examples.common)))
    dense[doc[is_common], row[is_common]] = tf[is_common]
    doc, term, tf = doc[~is_common], term[~is_common], tf[~is_common]
    first = examples.bounds[term]
    n = examples.bounds[term + 1] - first
    at = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
    rare = np.bincount(np.repeat(doc * size, n) + examples.holder[at], weights=np.repeat(tf, n) * examples.held[at], minlength=n_rows * size)
    return dense @ examples.common + rare.reshape(n_rows, size)


def nearest(scores: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
    """Similarity and number of each row's k nearest examples, nearest first; of equal ones the first."""
    size = scores.shape[1]
    # One number for similarity and place, so that no two are equal.
    key = np.rint(scores * 1e9).astype(np.int64) * size + np.arange(size - 1, -1, -1)
    if size > k:
        key = np.partition(key, size - k, axis=1)[:, size - k :]
    key = -np.sort(-key, axis=1)
    return key // size / 1e9, size - 1 - key % size


def _score(examples: Examples) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            doc, hashes, counts = term_counts(texts)
            at = np.minimum(np.searchsorted(examples.terms, hashes), max(len(examples.terms) - 1, 0))
            hit = examples.terms[at] == hashes if len(examples.terms) else np.zeros(len(hashes), dtype=bool)
            doc, term = doc[hit], at[hit]
            tf = (1 + np.log(counts[hit])) * examples.weight[term] if len(term) else np.zeros(0)
            tf /= np.sqrt(np.bincount(doc, weights=tf**2, minlength=len(texts)))[doc]
            score = np.full(len(texts), examples.base)
            evidence: list[list[int]] = [[] for _ in range(len(texts))]
            rows = np.unique(doc)
            for low in range(0, len(rows), ROWS):
                some = rows[low : low + ROWS]
                a, b = np.searchsorted(doc, (some[0], some[-1] + 1))
                best, who = nearest(similarities(np.searchsorted(some, doc[a:b]), term[a:b], tf[a:b], len(some), examples))
                vote = best**2 * examples.vote[who]
                score[some] = ((vote * examples.toxic[who]).sum(axis=1) + BASE_WEIGHT * examples.base) / (vote.sum(axis=1) + BASE_WEIGHT)
                for text, near, ids in zip(some.tolist(), best, who, strict=True):
                    evidence[text] = examples.doc_ids[ids[near > 0][:3]].tolist()
            others = [batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(np.clip(score, 0, 1)), pa.array(evidence, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "toxicity", "nearest_examples"],
            )

    return run


def score(documents: DataFrame, examples: Examples) -> DataFrame:
    """The documents with ``toxicity`` (0 to 1) and ``nearest_examples``, the ids of up to three that voted."""
    rows = documents.select([c for c in documents.columns if c not in ("toxicity", "nearest_examples")])
    schema = rows.select("*", F.lit(0.0).alias("toxicity"), F.array(F.lit(0).cast("long")).alias("nearest_examples")).schema
    return rows.mapInArrow(_score(examples), schema)
