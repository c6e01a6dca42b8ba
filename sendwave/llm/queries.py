"""The corpus operators applied to the shared tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwave.llm import (
    context_tree,
    extraction,
    near_duplicates,
    packing,
    quality_rules,
    repeated_spans,
    retrieval_packing,
    token_automaton,
    toxicity,
    unigrams,
    vector_search,
    whitening,
)
from sendwave.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level BPE vocabulary, a few megabytes, read where the job is started."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as held:
        return held.read()


def fold(of: int) -> Column:
    """Which of ``of`` equal parts a document belongs to."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % of


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract(read(spark, folder, "pages").select("page_id", "url", "html"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    examples = toxicity.learn(documents, read(spark, folder, "labels").filter(fold(5) != 0))
    scored = toxicity.score(documents, examples)
    return scored.select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "nearest_examples",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    return vector_search.nearest_vectors(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Context-tree and add-one unigram log10 probabilities of every document, learned from six sevenths."""
    documents = read(spark, folder, "documents").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_id"))
    tree = context_tree.score(documents, fold(7) != 2).dropDuplicates(["text_id"]).select("text_id", "score")
    base = unigrams.score(documents, unigrams.word_counts(documents.filter(fold(7) != 2)))
    return base.join(tree, "text_id").select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    rows = quality_rules.ledger(read(spark, folder, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.rejected("base").alias("base_failed"),
        (~quality_rules.rejected()).alias("kept"),
        "failures",
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one."""
    return repeated_spans.remove_repeated_spans(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more on four-word shingles."""
    found = near_duplicates.near_duplicates(read(spark, folder, "documents"), width=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return token_automaton.encode_and_decode(read(spark, folder, "documents"), tokenizer_json())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack(read(spark, folder, "documents"), tokenizer_json())


def sequences_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, next to the texts most like them."""
    return retrieval_packing.pack(read(spark, folder, "documents"), tokenizer_json())


def whitened_rows(vectors: DataFrame, limit: int = 32) -> DataFrame:
    """One row per vector and component, by falling variance, with what the fit says of them."""
    rows, found = whitening.whiten(vectors, limit)
    explained = F.array(*[F.lit(float(e)) for e in found.explained]).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(rows)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along its 32 main components, decorrelated and of equal variance."""
    return whitened_rows(read(spark, folder, "embeddings"))
