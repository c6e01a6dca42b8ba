"""Global positions without funnelling a table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwave.sources.tables import shared_dir


def global_position(df: DataFrame, order: list[Column], name: str = "position", parts: int | None = None) -> DataFrame:
    """Add a 1-based position of each row in the total order ``order``.

    A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
    partition. Instead the rows are range-partitioned on the order, numbered
    within each range, and offset by the row counts of the ranges before it;
    only the per-range counts (one row per partition) are combined globally.
    ``order`` must be a total order (unique tie-break) for the result to be
    deterministic.
    """
    spark = df.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range bounds come from a sample, so the numbered rows are written
    # once: counts and numbering then see the same partition of every row,
    # even if a lost task is recomputed.
    shared_dir(spark)
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    local = Window.partitionBy("_part").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.row_number().over(local)).cast("long"))
        .drop("_part", "_off")
    )


def dense_numbers(df: DataFrame, name: str) -> DataFrame:
    """Add consecutive numbers from 1, in no particular order, without sorting or moving rows.

    The rows are written once, so that counting and numbering see the same
    partitions; only one row per partition is combined globally.
    """
    shared_dir(df.sparkSession)
    kept = df.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of the place are the partition, the lower 33 the row within it.
    part = F.shiftright("_place", 33)
    counts = kept.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (
        kept.withColumn("_part", part).join(F.broadcast(offsets), "_part")
        .withColumn(name, number.cast("long")).drop("_place", "_part", "_before")
    )
