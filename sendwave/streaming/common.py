"""Stream plumbing shared by the streaming jobs.

Micro-batch outputs are written as ``<table>/batch=<id>`` folders, so a
replayed micro-batch overwrites its own folder with the same rows. What a
stream must remember between micro-batches lives in Spark's keyed state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType, **kw) -> DataFrame:
    """One stored table of ``root`` read as a stream: a file ``<name>.parquet`` or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return read_stream(spark, path.toString(), schema, **kw)
    return read_stream(spark, root, schema, file_glob=f"{name}.parquet", **kw)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows of ``table``, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(batch_path(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Rows of all written micro-batches, with their ``batch`` id."""
    full = StructType([*schema.fields, StructField("batch", LongType(), True)])
    if not path_exists(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table)


def read_batch(spark: SparkSession, table: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows one micro-batch wrote, read from its own folder (no listing of the others)."""
    return spark.read.schema(schema).parquet(batch_path(table, batch_id))


@contextmanager
def keyed_state(spark: SparkSession, drain: bool) -> Iterator[None]:
    """Start a query with keyed state; other queries keep their settings.

    Keyed state needs the RocksDB store. A query that only drains its input
    runs no micro-batches without data: timers would ask for them for ever.
    """
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    if drain:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def run_available(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Run ``process`` over every micro-batch until the input is drained.

    ``trigger`` defaults to ``availableNow``; with another one, e.g.
    ``{"processingTime": "1 second"}``, the query keeps running and is returned.
    """
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if trigger is None:
        q.awaitTermination()
    return q
