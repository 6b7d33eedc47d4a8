"""Data-quality jobs: quarantine folders, set-key routing, offset coverage, redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import quality
from riskstream.plans import decoding
from riskstream.plans.sql_fragments import CHANGE_DOCS_CTE, RISK_EVENTS_CTE, with_ctes
from riskstream.schemas import TOPIC_COLUMNS
from riskstream.storage import run_folder


def write_quarantine(labelled: DataFrame, folder: str) -> None:
    """Write labelled records in one pass: `outcome=clean/` holds the ok records, `outcome=quarantine/` the rest.

    Both outputs come from a single write partitioned by outcome, so the input
    is decoded once. Every row keeps its raw key and value, its decoded fields
    and its reason.
    """
    outcome = F.when(F.col("reason") == "ok", F.lit("clean")).otherwise(F.lit("quarantine"))
    labelled.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy(
        "outcome"
    ).parquet(folder)


def _quarantine_job(spark: SparkSession, job: str, labelled: DataFrame) -> DataFrame:
    folder = run_folder(spark, job)
    write_quarantine(labelled, folder)
    return spark.read.schema(labelled.schema).parquet(folder).select("partition", "offset", "reason")


def quarantine_risk_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label each risk record with the first check it fails; split clean and quarantined records."""
    labelled = quality.label_risk_records(decoding.risk_records(spark, base_dir))
    return _quarantine_job(spark, "quarantine_risk_records", labelled)


def quarantine_change_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label each change record with the first decoding step it fails; quarantine failures."""
    labelled = quality.label_change_records(decoding.change_records(spark, base_dir))
    return _quarantine_job(spark, "quarantine_change_records", labelled)


def record_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct records per topic and quarantine reason, across both topics."""
    columns = ["topic", "partition", "offset", "reason"]
    risk = quality.label_risk_records(decoding.risk_records(spark, base_dir)).select(*columns)
    change = quality.label_change_records(decoding.change_records(spark, base_dir)).select(*columns)
    return quality.reason_counts(risk.unionByName(change))


def both_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    return decoding.change_records(spark, base_dir).unionByName(decoding.risk_records(spark, base_dir))


def topic_offset_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offset range, gaps, repeated deliveries and time range per topic partition."""
    return quality.offset_coverage(
        both_topics(spark, base_dir).select("topic", "partition", "offset", "timestamp")
    )


def redelivered_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records delivered more than once in either topic."""
    return quality.redelivered(both_topics(spark, base_dir).select("topic", "partition", "offset"))


def split_change_feed_by_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write change records into one folder per envelope set key and count each folder.

    Readable records land under `readable_folder=true/set_folder=<key>/` (a null
    key gets Spark's default partition folder); unreadable ones under
    `readable_folder=false/`. Each row also keeps `readable` and `set_key` as data
    columns, so the counts, read back from what was written, keep the exact key
    text (folder names cannot tell an empty key from a null one).
    """
    folder = run_folder(spark, "split_change_feed_by_set")
    routed = quality.route_by_set_key(decoding.change_records(spark, base_dir))
    to_write = routed.select(
        *TOPIC_COLUMNS,
        "readable",
        "set_key",
        F.col("readable").alias("readable_folder"),
        F.coalesce(F.concat(F.lit("set-"), "set_key"), F.lit("no-set")).alias("set_folder"),  # an empty key isn't a missing one
    )
    to_write.write.partitionBy("readable_folder", "set_folder").parquet(folder)
    written = spark.read.schema(to_write.schema).parquet(folder)
    return quality.set_key_counts(written)


# Reference SQL (DuckDB, over views named after the tables) for the results above.
_RISK_REASONS = r""",
risk_reasons AS (
  SELECT topic, partition, "offset",
         CASE WHEN null_value THEN 'null_value'
              WHEN NOT is_object THEN 'not_json'
              WHEN customer_type IS DISTINCT FROM 'VARCHAR' OR customer = '' THEN 'no_customer'
              WHEN score IS NULL THEN 'bad_score'
              WHEN event_time IS NULL THEN 'bad_time'
              ELSE 'ok' END AS reason
  FROM risk_parsed
)
"""

_CHANGE_REASONS = r""",
change_reasons AS (
  SELECT topic, partition, "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT is_envelope THEN 'bad_envelope'
              WHEN coalesce(entry_count, 0) = 0 THEN 'no_entries'
              WHEN doc_bytes IS NULL THEN 'bad_base64'
              WHEN NOT is_document THEN 'not_document'
              WHEN email IS NULL THEN 'no_email'
              WHEN birthDay IS NULL THEN 'no_birthday'
              ELSE 'ok' END AS reason
  FROM change_fields
)
"""

QUARANTINE_CHANGE_RECORDS_SQL = (
    with_ctes(CHANGE_DOCS_CTE) + _CHANGE_REASONS + 'SELECT partition, "offset", reason FROM change_reasons'
)

QUARANTINE_RISK_RECORDS_SQL = (
    with_ctes(RISK_EVENTS_CTE) + _RISK_REASONS + 'SELECT partition, "offset", reason FROM risk_reasons'
)

RECORD_QUALITY_COUNTS_SQL = with_ctes(CHANGE_DOCS_CTE, RISK_EVENTS_CTE) + _CHANGE_REASONS + _RISK_REASONS + r"""
SELECT topic, reason, count(*) AS records, count(DISTINCT (partition, "offset")) AS distinct_records
FROM (SELECT * FROM change_reasons UNION ALL SELECT * FROM risk_reasons) GROUP BY topic, reason"""

_BOTH_TOPICS = r"""WITH records AS (
  SELECT topic, partition, "offset", "timestamp" FROM change_topic
  UNION ALL
  SELECT topic, partition, "offset", "timestamp" FROM risk_topic
)
"""

TOPIC_OFFSET_COVERAGE_SQL = _BOTH_TOPICS + r"""
SELECT topic, partition, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) AS records, count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("timestamp") AS min_time, max("timestamp") AS max_time
FROM records GROUP BY topic, partition"""

REDELIVERED_RECORDS_SQL = _BOTH_TOPICS + r"""
SELECT topic, partition, "offset", count(*) AS copies
FROM records GROUP BY topic, partition, "offset" HAVING count(*) > 1"""

SPLIT_CHANGE_FEED_BY_SET_SQL = with_ctes(CHANGE_DOCS_CTE) + r"""
SELECT is_envelope AS readable, CASE WHEN is_envelope THEN set_key END AS set_key,
       count(*) AS records, count(DISTINCT (partition, "offset")) AS distinct_records
FROM change_docs GROUP BY 1, 2"""
