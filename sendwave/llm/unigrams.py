"""Add-one unigram scores of texts, with word counts over the whole corpus.

Words are runs of bytes outside ASCII white space with A-Z in lower case; every
text ends with one end token, which counts as a token as well.

Frequent words, those with more than one in ``2**FREQUENT_BITS`` of all tokens,
are looked up in a table that goes to every task: by that definition it holds at
most ``2**FREQUENT_BITS`` words. The other words of each text are joined with
their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from sendwave.llm.storage import keep
from sendwave.llm.text import LOWER_CODES, Texts, arrays, slices

FREQUENT_BITS = 21
END_TOKEN = 0


def _distinct(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each word's hash, the distinct hashes, and the texts' word bounds."""
    words = texts.spans()
    codes, distinct = pd.factorize(texts.hashes(words, LOWER_CODES))
    return codes, distinct, words.bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in slices(batches, "text"):
        codes, distinct, _ = _distinct(texts)
        words = np.append(distinct.view(np.int64), END_TOKEN)
        counts = np.append(np.bincount(codes, minlength=len(distinct)), len(texts))
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "n"])


def word_counts(documents: DataFrame) -> DataFrame:
    """(word hash, n) over all texts, written once."""
    return keep(documents.select("text").mapInArrow(_count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def _look_up(words: np.ndarray, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end_count = counts[words == END_TOKEN].sum()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text"):
            codes, distinct, bounds = _distinct(texts)
            distinct = distinct.view(np.int64)
            at = np.minimum(np.searchsorted(words, distinct), max(len(words) - 1, 0))
            found = words[at] == distinct if len(words) else np.zeros(len(distinct), dtype=bool)
            seen = np.where(found, counts[at] if len(words) else 0, 0)
            known = np.concatenate(([0], np.cumsum(found[codes])))
            logs = np.concatenate(([0.0], np.cumsum(np.log10(seen + 1.0)[codes])))
            rare = ~found[codes]
            rare_bounds = np.concatenate(([0], np.cumsum(rare)))[bounds]
            size = np.diff(bounds)
            others = [batch.column(n) for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [
                    *others,
                    pa.array(size + 1),
                    pa.array(np.diff(known[bounds]) + int(end_count > 0)),
                    pa.array(np.diff(logs[bounds]) + np.log10(end_count + 1.0)),
                    arrays(distinct[codes[rare]], rare_bounds),
                ],
                names=[*(n for n in batch.schema.names if n != "text"), "n_tokens", "n_known", "logs", "rare"],
            )

    return run


def score(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """The documents without text, plus n_tokens, n_known, train_tokens and base_score (log10).

    Null texts count as empty: one end token. Every row is scored by itself.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    limit = total["tokens"] >> FREQUENT_BITS
    frequent = counts.filter((F.col("n") > limit) | (F.col("word") == END_TOKEN)).orderBy("word").toPandas()
    own = [c for c in documents.columns if c != "text"]
    schema = documents.select(own).schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("logs", "double")):
        schema = schema.add(name, kind)
    schema = schema.add("rare", ArrayType(LongType()))
    looked_up = documents.select(*own, "text").mapInArrow(_look_up(frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)), schema)
    rows = keep(looked_up.withColumn("row", F.monotonically_increasing_id()), "frequent-words")
    rest = counts.filter((F.col("n") <= limit) & (F.col("word") != END_TOKEN))
    rare = rows.select("row", F.explode("rare").alias("word")).join(rest, "word").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs")
    )
    size = float(total["tokens"] + total["distinct"] + 1)
    return rows.drop("rare").join(rare, "row", "left").select(
        *own,
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(size))).alias("base_score"),
    )
