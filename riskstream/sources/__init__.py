"""Topic and table readers."""

from riskstream.sources.topics import (
    captures,
    kafka_options,
    read_snapshot,
    read_table,
    read_topic,
    stream_kafka_topic,
    stream_topic,
    stream_topic_files,
    table_path,
)

__all__ = [
    "captures",
    "kafka_options",
    "read_snapshot",
    "read_table",
    "read_topic",
    "stream_kafka_topic",
    "stream_topic",
    "stream_topic_files",
    "table_path",
]
