"""Every corpus operator returns no rows for no rows."""

import pytest
from pyspark.sql import functions as F

from sendwave.llm import context_tree, extraction, near_duplicates, packing, quality_rules, repeated_spans, token_automaton, toxicity, unigrams, vector_search
from sendwave.llm.queries import tokenizer_json


def likelihoods(docs):
    scored = context_tree.score(docs, F.lit(True))
    return unigrams.score(docs, unigrams.word_counts(docs)).join(scored, "doc_id")


OPERATORS = {
    "near_duplicates": near_duplicates.near_duplicates,
    "quality": quality_rules.ledger,
    "repeated_spans": repeated_spans.remove_repeated_spans,
    "tokens": lambda docs: token_automaton.encode_and_decode(docs, tokenizer_json()),
    "packing": lambda docs: packing.pack(docs, tokenizer_json()),
    "toxicity": lambda docs: toxicity.score(docs, toxicity.learn(docs, docs.selectExpr("doc_id", "1 as toxic"))),
    "likelihoods": likelihoods,
    "pages": lambda docs: extraction.extract(docs.withColumnRenamed("text", "html")),
    "vectors": lambda docs: vector_search.nearest_vectors(
        docs.selectExpr("doc_id as vec_id", "array(1.0) as embedding"), F.col("vec_id") % 20 == 0
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows_give_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], "doc_id long, text string")).collect() == []
