"""Document lengths in flat token files, found from the end-of-document ids alone.

A token file is nothing but ids, one after the other; documents end with an end
id and may run on from one file into the next. Files are cut into blocks, which
tasks read and search by themselves, so a file may have any size. Every block is
searched in one vector comparison. A prefix scan over one small row per block then carries
the position of the last end before it, which closes the documents that began in
an earlier block or file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sendwave.llm.storage import keep
from sendwave.llm.text import arrays

BLOCK_TOKENS = 1 << 20
TASK_BYTES = 128 << 20


def _opened(path: str) -> pa.NativeFile:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    files, place = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{quote(rest)}")
    return files.open_input_file(place)


def _scan(end_id: int, kind: str, block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    width = np.dtype(kind).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, number in zip(batch.column("path").to_pylist(), batch.column("number").to_pylist(), strict=True):
                with _opened(path) as held:
                    part = np.frombuffer(held.read_at(block * width, number * block * width), kind)
                ends = np.flatnonzero(part == end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([number], pa.int64()), pa.array([len(part)], pa.int64()), arrays(ends, np.array([0, len(ends)]))],
                    names=["path", "number", "size", "ends"],
                )

    return run


def _blocks(spark: SparkSession, folder: str, block_bytes: int) -> DataFrame:
    """(path, number) of every block of the files, dealt out evenly; only names and sizes are read."""
    files = spark.read.format("binaryFile").load(folder).select("path", "length").filter("length > 0")
    total = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    numbers = F.sequence(F.lit(0).cast("long"), F.expr(f"(length - 1) div {block_bytes}"))
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return files.select("path", F.explode(numbers).alias("number")).repartition(tasks)


def document_lengths(spark: SparkSession, folder: str, end_id: int, kind: str = "<u2", block: int = BLOCK_TOKENS) -> DataFrame:
    """(document, start, n_tokens, closed) for every document of the files, which are read in order of their names.

    ``document`` counts from 0, ``start`` is the position of its first id over
    all files, ``n_tokens`` leaves out the end id. Ids after the last end make a
    document that is not ``closed``. Two ends in a row enclose an empty document.
    No files or only empty ones give no rows.

    Tasks open the files themselves: the folder must be shared by all executors, or
    lie in a store that pyarrow can open, such as S3 or HDFS.
    """
    ranges = _blocks(spark, folder, block * np.dtype(kind).itemsize)
    blocks = keep(ranges.mapInArrow(_scan(end_id, kind, block), "path string, number bigint, size bigint, ends array<bigint>"), "separators")
    in_order = Window.orderBy("path", "number").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("path", "number", "size", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    before = sizes.select(
        "path",
        "number",
        F.coalesce(F.sum("size").over(in_order), F.lit(0)).alias("offset"),
        F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("closed_before"),
        "n",
        "last",
        "size",
    )
    before = before.withColumn("open_from", F.coalesce(F.max(F.col("offset") + F.col("last") + 1).over(in_order), F.lit(0)))
    placed = blocks.select("path", "number", "ends").join(before.select("path", "number", "offset", "closed_before", "open_from"), ["path", "number"])
    found = placed.select("*", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("open_from")).otherwise(F.col("offset") + F.expr("ends[i - 1]") + 1)
    documents = found.select(
        (F.col("closed_before") + F.col("i")).alias("document"), start.alias("start"), (F.col("offset") + F.col("end") - start).alias("n_tokens"), F.lit(True).alias("closed")
    )
    whole = before.agg(
        F.max(F.col("offset") + F.col("size")).alias("tokens"),
        F.coalesce(F.max(F.col("offset") + F.col("last") + 1), F.lit(0)).alias("start"),
        F.sum("n").alias("document"),
    )
    rest = whole.filter("tokens > start").select("document", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"))
    return documents.unionByName(rest)
