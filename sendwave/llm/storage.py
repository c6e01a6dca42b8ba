"""Intermediate results written once under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sendwave.sources.tables import materialize, new_run_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and return it read back, so later steps never recompute it.

    The files lie in the folder that all executors share, so a lost executor
    costs no more than the tasks it was running.
    """
    spark = df.sparkSession
    return materialize(spark, df, new_run_dir(spark, name))
