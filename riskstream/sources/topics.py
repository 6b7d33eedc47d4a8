"""Topic readers: Kafka, or a Parquet capture of a topic in the same record layout.

Both yield the seven topic-record columns (`key, value, topic, partition,
offset, timestamp, timestampType`), so nothing downstream knows which transport
is in use. Readers start from the earliest record and, like Spark's Kafka
source, fail on lost offsets unless `fail_on_data_loss=False` is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskstream.schemas import PROFILE_SNAPSHOT, TOPIC_COLUMNS, TOPIC_RECORD


def table_path(base_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one named Parquet table."""
    return spark.read.parquet(table_path(base_dir, name))


def read_topic(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of a captured topic, in the topic record layout."""
    return read_table(spark, base_dir, name).select(*TOPIC_COLUMNS)


def read_snapshot(spark: SparkSession, base_dir: str, name: str = "profile_snapshot") -> DataFrame:
    """Batch read of the sorted-set snapshot."""
    return read_table(spark, base_dir, name).select(*PROFILE_SNAPSHOT.fieldNames())


def captures(base_dir: str, *names: str) -> str:
    """One path for several captures of a topic, each the next delivery of it.

    A job that is started again on its checkpoint with a further name goes on with just that delivery.
    """
    return f"{base_dir.rstrip('/')}/{{{','.join(names)}}}.parquet"


def stream_topic_files(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a topic captured as Parquet files, in the topic record layout.

    `path` is a folder of Parquet files, a single `.parquet` file, or a pattern as `captures` makes it; a file
    stream needs a folder, so a single file is read as its folder filtered to
    that file name. The path may lie on any file system that Spark reads. New files that appear later are picked up as new batches.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "{" in path:
        return reader.parquet(path).select(*TOPIC_COLUMNS)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.getFileStatus(location).isDirectory():  # raises an error if nothing is there
        path, _, name = path.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path).select(*TOPIC_COLUMNS)


def kafka_options(
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source, reading one topic from its start by default."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true" if fail_on_data_loss else "false",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def stream_kafka_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Kafka topic in the topic record layout (needs the Kafka connector jar)."""
    options = kafka_options(
        brokers, topic, starting_offsets, fail_on_data_loss, max_offsets_per_trigger
    )
    return spark.readStream.format("kafka").options(**options).load().select(*TOPIC_COLUMNS)



def stream_topic(spark: SparkSession, topic: str, brokers: str | None = None, fail_on_data_loss: bool = True) -> DataFrame:
    """Stream a topic from its earliest record: a Kafka topic, or without brokers a path with its records."""
    if brokers:
        return stream_kafka_topic(spark, brokers, topic, fail_on_data_loss=fail_on_data_loss)
    return stream_topic_files(spark, topic)
