"""Exact nearest vectors by inner product, term at a time.

Vectors are turned into whole numbers, and a block of them is stored by
component: the postings of a component are its values, one place per vector. A
query adds each of its non-zero components, times that component's postings, to
an array of scores for the whole block, and the highest are selected from it.
Blocks of queries meet blocks of vectors in tasks of their own, and the best of
every block are merged, so neither side is ever held whole.

Vectors that are null, or hold a null or non-finite component, take no part.
Missing components count as 0. Repeated rows are vectors of their own: a row is
left out of its own result only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwave.llm.storage import keep

VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024


def _blocked(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Deal rows evenly over numbered blocks of about ``size``."""
    blocks = -(-rows.count() // size) or 1
    return rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")), blocks


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _search(k: int):
    def run(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(block):
            block = block.sort_values(["vec_id", "row"], kind="stable")
            ids, rows = block["vec_id"].to_numpy(), block["row"].to_numpy()
            width = max(queries["vector"].map(len).max(), block["vector"].map(len).max())
            postings = np.ascontiguousarray(_matrix(block["vector"], width).T)
            weights = _matrix(queries["vector"], width)
            if float(np.abs(postings).max(initial=0)) * float(np.abs(weights).max(initial=0)) * width < 2**31:
                postings, weights = postings.astype(np.int32), weights.astype(np.int32)
            place = np.arange(len(ids))
            part = np.empty(len(ids), dtype=postings.dtype)
            for query_row, query_id, query in zip(queries["row"], queries["vec_id"], weights, strict=True):
                scores = np.zeros(len(ids), dtype=postings.dtype)
                for component in np.flatnonzero(query):
                    np.multiply(postings[component], query[component], out=part)
                    scores += part
                others = place[rows != query_row]
                # Equal scores rank by place, which is the order of vec_id.
                order = scores[others].astype(np.int64)
                if len(others) > k:
                    least = np.partition(order, len(order) - k)[len(order) - k]
                    others, order = others[order >= least], order[order >= least]
                top = np.argsort(-order, kind="stable")[:k]
                found.append(pd.DataFrame({
                    "query_row": query_row, "query_id": query_id, "vec_id": ids[others[top]], "row": rows[others[top]], "score": order[top]
                }))
        columns = ["query_row", "query_id", "vec_id", "row", "score"]
        return pd.concat(found)[columns] if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in columns})

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """query_id, rank, vec_id and score of the k vectors with the highest inner product for each query row.

    ``vectors`` has vec_id and embedding; a component x counts as floor(scale * x).
    Equal scores rank by vec_id.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    sound = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x")).filter(
        F.col("x").isNotNull() & F.col("vec_id").isNotNull() & sound
    )
    whole = whole.select("vec_id", F.transform("x", lambda c: F.floor(c * scale)).alias("vector"))
    whole = keep(whole.withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries, query_blocks = _blocked(whole.filter(is_query), QUERY_BLOCK)
    blocks, vector_blocks = _blocked(whole, VECTOR_BLOCK)
    # Every block of queries goes to every block of vectors.
    queries = queries.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1))))
    blocks = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    found = queries.groupBy("block", "other").cogroup(blocks.groupBy("other", "block")).applyInPandas(
        _search(k), "query_row bigint, query_id bigint, vec_id bigint, row bigint, score bigint"
    )
    best_first = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
