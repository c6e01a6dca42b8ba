"""Prepares the documents table for training: filter, de-duplicate and pack.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns packed sequences. ``run`` writes
every stage's result under the session's shared folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwave.llm import near_duplicates, packing, quality_rules, repeated_spans, toxicity
from sendwave.llm.queries import read, tokenizer_json
from sendwave.llm.storage import keep


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    rows = quality_rules.ledger(docs, keep_text=True)
    return rows.filter(~quality_rules.rejected()).select(docs.columns)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity, learned from the labelled ones, is 0.5 or more."""
    examples = toxicity.learn(docs, read(spark, sf_dir, "labels"))
    return toxicity.score(docs, examples).filter("toxicity < 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once."""
    groups = near_duplicates.near_duplicates(docs)
    row = F.struct("doc_id", "text_id")
    first = groups.filter("n_shingles > 0").groupBy("component_id").agg(F.min(row).alias("first"))
    spare = groups.join(first, "component_id").filter(row != F.col("first")).select("doc_id", "text_id").distinct()
    rows = docs.withColumn("text_id", F.xxhash64("doc_id", "text"))
    keys = ["doc_id", "text_id"]
    return rows.join(spare, keys, "left_anti").dropDuplicates(keys).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; drop documents of which nothing is left."""
    cut = repeated_spans.remove_repeated_spans(docs)
    left = cut.filter((F.col("n_removed") == 0) | (F.length("text") > 0))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed sequences."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
