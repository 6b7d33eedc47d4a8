"""Readers of the corpus tables, and folders for what jobs write on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.storage import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a data folder, through Spark's own reader."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written to shared storage and read back.

    Later steps start from these files: nothing upstream runs again, also when an
    executor is lost.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str) -> "F.Column":
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
