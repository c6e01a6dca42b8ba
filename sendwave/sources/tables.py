"""Readers and writers for the campaign tables.

Tables live as Parquet under a root folder, one ``<name>.parquet`` each. Reads
declare the schema so that nothing is inferred and column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwave.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    if name == "events":
        # The shared events table stores wall-clock timestamps without a zone;
        # they are UTC wall-clock times, whatever the session zone.
        df = df.withColumn(
            "ts", F.expr("cast(convert_timezone('UTC', current_timezone(), ts) as timestamp)")
        )
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs write their next-state tables and stream checkpoints beneath it so
    that a lost executor never loses a committed result.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    if sc.master.startswith("local"):
        # A single-machine session has no cluster folder: its own temporary
        # folder is shared by all of its tasks.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sendwave-"))
        return sc._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a shared folder for job outputs and checkpoints"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/sendwave/{job}/{uuid.uuid4().hex}"


# Recipients files are sorted by campaign and id inside each file, so the
# Parquet row-group statistics let a per-campaign or id-range read skip most
# of the table.
RECIPIENT_ORDER = ("campaign_id", "id")


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, sort_by: tuple[str, ...] | None = None
) -> None:
    """Write a result once; later steps read it back, which cuts the lineage.

    ``sort_by`` sorts rows within each task (no shuffle) before writing.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str, sort_by: tuple[str, ...] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return it read back from there."""
    write_table(df, path, sort_by=sort_by)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan yields too few tasks.

    A large file written as a single row group is read by one task; for
    expensive per-row work (JSON parsing) a round-robin repartition to the
    default parallelism pays for itself. Scans that already split well are
    left alone, as are streams.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
