"""riskstream: decode, clean and enrich customer risk event streams on Spark.

Reads keyed records from Kafka topics or from Parquet captures of them, unpacks
key-value store change records that carry base64-encoded JSON customer profiles,
parses customer risk events, pairs scores with birth years, and publishes the
enriched rows as keyed JSON, resuming from a checkpoint after a restart. Every
transformation is a `DataFrame -> DataFrame` function over Spark's built-in
expressions, so it runs unchanged on batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
