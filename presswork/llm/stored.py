"""Intermediate results as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from presswork.config import new_work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and go on from the files.

    This cuts the lineage as a checkpoint does, and Spark then knows the true
    size. Estimates carried over from round to round of a loop grow without bound.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
