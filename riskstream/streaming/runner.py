"""Run a streaming plan to completion into a fresh folder and read back what it committed.

This is how bounded runs of the live jobs are executed: an `availableNow`
trigger drains every record available at start (in one or more micro-batches)
and stops, leaving its offsets and state in the checkpoint for the next run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskstream.storage import run_folder
from riskstream.streaming.sinks import drain, read_folder, start_folder_sink


@dataclass(frozen=True)
class RunFolders:
    """Output and checkpoint folders of one streaming run."""

    output: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "RunFolders":
        base = run_folder(spark, job)
        return cls(output=f"{base}/output", checkpoint=f"{base}/checkpoint")


def run_to_folder(
    spark: SparkSession,
    stream: DataFrame,
    folders: RunFolders,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Drain `stream` into `folders.output` and return the committed rows."""
    query = start_folder_sink(
        stream, folders.output, folders.checkpoint, partition_by=partition_by
    )
    drain(query)
    return read_folder(spark, folders.output, stream)


def run_stream(spark: SparkSession, job: str, stream: DataFrame) -> DataFrame:
    """Drain a stream into a new run folder of `job` and return the committed rows."""
    return run_to_folder(spark, stream, RunFolders.fresh(spark, job))
