"""Batch decoding reports over the captured topics and the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskstream.operators import profiles, risk
from riskstream.plans.live import CHANGE_TOPIC, RISK_TOPIC, SNAPSHOT
from riskstream.plans.sql_fragments import (
    CHANGE_DOCS_CTE,
    RISK_EVENTS_CTE,
    SNAPSHOT_DOCS_CTE,
    with_ctes,
)
from riskstream.sources import read_snapshot, read_topic


def risk_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic(spark, base_dir, RISK_TOPIC)


def change_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_topic(spark, base_dir, CHANGE_TOPIC)


def snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_snapshot(spark, base_dir, SNAPSHOT)


def topic_records_as_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk records' key and value bytes as text, broker columns dropped."""
    return risk.records_as_text(risk_records(spark, base_dir))


def decode_change_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat envelope columns of every change record that is a JSON object."""
    return profiles.decode_change_envelopes(change_records(spark, base_dir))


def decode_customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer documents carried in change records, with record coordinates."""
    return profiles.decode_customer_profiles(change_records(spark, base_dir))


def complete_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded customer documents with both an email and a birthday."""
    return profiles.complete_profiles(decode_customer_profiles(spark, base_dir))


def parse_risk_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every risk record decoded, with coordinates and parsed event time."""
    return risk.parse_risk_events(risk_records(spark, base_dir)).select(
        "partition", "offset", "record_time", "customer", "score", "riskDate", "event_time"
    )


def snapshot_customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer documents held in the sorted-set snapshot."""
    return profiles.snapshot_customer_profiles(snapshot(spark, base_dir)).drop("member")


def key_value_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk records whose key disagrees with the customer inside the value."""
    return risk.key_value_mismatch(risk_records(spark, base_dir))


def dedupe_risk_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct decoded risk event, with its first record and record count."""
    return risk.dedupe_risk_events(risk_records(spark, base_dir))


def birth_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch (email, birthYear) rows of the change feed."""
    return profiles.customer_birth_years(change_records(spark, base_dir))


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch (customer, score) rows of the risk topic."""
    return risk.risk_scores(risk_records(spark, base_dir))


def birth_year_profile_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows and distinct emails per birth year."""
    return profiles.birth_year_profile_counts(birth_years(spark, base_dir))


# Reference SQL (DuckDB, over views named after the tables) for the results above.
DECODE_CHANGE_ENVELOPES_SQL = with_ctes(CHANGE_DOCS_CTE) + r"""
SELECT partition, "offset", envelope_key, set_key,
       t ->> '$.existType' AS exist_type,
       CASE WHEN json_type(t, '$.Ch') = 'BOOLEAN' THEN CAST(json_extract(t, '$.Ch') AS BOOLEAN) END AS ch,
       CASE WHEN json_type(t, '$.Incr') = 'BOOLEAN' THEN CAST(json_extract(t, '$.Incr') AS BOOLEAN) END AS incr,
       CAST(entry_count AS INTEGER) AS entry_count,
       element AS first_element,
       CASE WHEN json_type(t, '$.zSetEntries[0].Score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract(t, '$.zSetEntries[0].Score') AS DOUBLE) END AS first_score
FROM (SELECT * FROM change_docs WHERE is_envelope)"""

DECODE_CUSTOMER_PROFILES_SQL = with_ctes(CHANGE_DOCS_CTE) + r"""
SELECT partition, "offset", "timestamp", set_key, customerName, email, phone, birthDay FROM profiles"""

COMPLETE_PROFILES_SQL = with_ctes(CHANGE_DOCS_CTE) + r"""
SELECT customerName, email, phone, birthDay FROM profiles
WHERE email IS NOT NULL AND birthDay IS NOT NULL"""

PARSE_RISK_EVENTS_SQL = with_ctes(RISK_EVENTS_CTE) + r"""
SELECT partition, "offset", record_time, customer, score, riskDate, event_time FROM risk_parsed"""

SNAPSHOT_CUSTOMER_PROFILES_SQL = with_ctes(SNAPSHOT_DOCS_CTE) + r"""
SELECT email, customerName, phone, birthDay, birthYear, score FROM snapshot_docs"""

KEY_VALUE_MISMATCH_SQL = with_ctes(RISK_EVENTS_CTE) + r"""
SELECT partition, "offset", key_text, customer FROM risk_events
WHERE key_text IS NOT NULL AND customer IS NOT NULL AND key_text <> customer"""

DEDUPE_RISK_EVENTS_SQL = with_ctes(RISK_EVENTS_CTE) + r"""
, records AS (
  SELECT DISTINCT partition, "offset", record_time, customer, score, riskDate FROM risk_events
  WHERE customer IS NOT NULL OR score IS NOT NULL OR riskDate IS NOT NULL
)
SELECT customer, score, riskDate,
       arg_min(partition, (record_time, partition, "offset")) AS partition,
       arg_min("offset", (record_time, partition, "offset")) AS "offset",
       count(*) AS records
FROM records GROUP BY customer, score, riskDate"""

BIRTH_YEAR_PROFILE_COUNTS_SQL = with_ctes(CHANGE_DOCS_CTE) + r"""
SELECT birthYear, count(*) AS profile_rows, count(DISTINCT email) AS emails
FROM birth_years GROUP BY birthYear"""
