"""Streaming sinks: folders (exactly once), Kafka topics (at least once) and the console.

Every sink keeps its source offsets and operator state under a checkpoint
location, so a stopped query resumes where it left off: on restart it neither
loses nor repeats records in a folder sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.kept_tables import KeptTable


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_folder_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_format: str = "parquet",
    partition_by: list[str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream's rows to files under `path`; exactly once through the sink log."""
    writer = (
        stream.writeStream.format(output_format)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def kafka_sink_options(
    brokers: str, topic: str, checkpoint: str
) -> dict[str, str]:
    """Options for Spark's Kafka sink. Data-loss handling is a reader option, not set here."""
    return {
        "kafka.bootstrap.servers": brokers,
        "topic": topic,
        "checkpointLocation": checkpoint,
    }


def start_kafka_sink(
    keyed: DataFrame,
    brokers: str,
    topic: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish `key, value` rows to a Kafka topic (needs the Kafka connector jar)."""
    writer = (
        keyed.select("key", "value")
        .writeStream.format("kafka")
        .options(**kafka_sink_options(brokers, topic, checkpoint))
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


def start_topic_sink(keyed: DataFrame, topic: str, checkpoint: str, brokers: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Publish `key, value` rows to a Kafka topic, or without brokers to a folder of records."""
    if brokers:
        return start_kafka_sink(keyed, brokers, topic, checkpoint, available_now)
    return start_folder_sink(keyed.select("key", "value"), topic, checkpoint, available_now=available_now)


def start_batch_job(stream: DataFrame, job: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Call `job(rows, number)` for every batch of new rows. After a failure, the last batch may come again with its number."""
    writer = stream.writeStream.foreachBatch(job).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def start_console_sink(
    stream: DataFrame, shown: KeptTable, checkpoint: str, available_now: bool = False, num_rows: int = 20, truncate: bool = True
) -> StreamingQuery:
    """Print each batch's new rows, at most `num_rows` of them, and keep all rows handed over in the table `shown`.

    The table's part column is the batch number, so a batch that comes again replaces itself.
    """

    def hand_over(batch: DataFrame, number: int) -> None:
        if not batch.isEmpty():
            shown.replace(batch.withColumn(shown.part, F.lit(number)))
            print(f"Batch {number}")
            shown.read([number]).drop(shown.part).show(num_rows, truncate)

    return start_batch_job(stream, hand_over, checkpoint, available_now)


def drain(query: StreamingQuery) -> None:
    """Wait for an `availableNow` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def read_folder(spark: SparkSession, path: str, stream: DataFrame, output_format: str = "parquet") -> DataFrame:
    """Read back what a folder sink committed, with the stream's schema.

    Reading through the sink's log shows only committed files, so the result
    is exactly the rows written once each.
    """
    return spark.read.schema(stream.schema).format(output_format).load(path)
