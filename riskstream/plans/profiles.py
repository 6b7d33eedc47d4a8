"""Profile-state jobs: current profiles, history, conflicts, identities and enriched risk events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import aggregates, identity, joins
from riskstream.operators import profiles as profile_ops
from riskstream.plans import decoding, reports
from riskstream.plans.live import risk_topic_stream
from riskstream.operators.risk import parse_risk_events
from riskstream.plans.sql_fragments import (
    CHANGE_DOCS_CTE,
    CURRENT_PROFILES_CTE,
    PROFILE_HISTORY_CTE,
    RISK_EVENTS_CTE,
    SNAPSHOT_DOCS_CTE,
    with_ctes,
)
from riskstream.storage import run_folder
from riskstream.streaming.runner import run_stream


def change_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_ops.decode_customer_profiles(decoding.change_records(spark, base_dir))


def snapshot_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_ops.snapshot_customer_profiles(decoding.snapshot(spark, base_dir))


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return identity.profile_documents(change_documents(spark, base_dir), snapshot_documents(spark, base_dir))


def current_customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The change feed upserted into the snapshot: each email's current profile."""
    return identity.current_profiles(documents(spark, base_dir))


def write_current_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Materialize the current-profile table in a new folder and return it read back."""
    folder = run_folder(spark, "current_customer_profiles")
    current = current_customer_profiles(spark, base_dir)
    current.write.parquet(folder)
    return spark.read.schema(current.schema).parquet(folder)


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each email's profile, with validity intervals."""
    return identity.profile_history(change_documents(spark, base_dir))


def conflicting_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emails whose snapshot and change documents disagree on birth year."""
    docs = change_documents(spark, base_dir).select("email", "birthDay").unionByName(
        snapshot_documents(spark, base_dir).select("email", "birthDay")
    )
    return identity.conflicting_birth_years(docs)


def profile_changes_since_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of changed customers whose current value differs from the snapshot."""
    return identity.changed_fields(
        current_customer_profiles(spark, base_dir),
        identity.snapshot_winners(snapshot_documents(spark, base_dir)),
    )


def linked_customer_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped transitively by shared normalized email or phone."""
    docs = change_documents(spark, base_dir).select("email", "phone").unionByName(
        snapshot_documents(spark, base_dir).select("email", "phone")
    )
    return identity.linked_identities(docs)


def risk_with_current_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk events, read as a stream, enriched with the current profile's birth year.

    The current-profile table is written first and the stream joins it as a
    static table, which needs no join state.
    """
    current = write_current_profiles(spark, base_dir)
    events = parse_risk_events(risk_topic_stream(spark, base_dir))
    enriched = joins.with_current_birth_year(events, current)
    return run_stream(
        spark,
        "risk_with_current_profile",
        enriched.select("partition", "offset", "customer", "score", "riskDate", "birthYear"),
    )


def risk_with_profile_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk events enriched with the profile version in force at their record time."""
    enriched = joins.with_profile_as_of(
        reports.events(spark, base_dir),
        profile_history(spark, base_dir),
        identity.snapshot_winners(snapshot_documents(spark, base_dir)),
    )
    return enriched.select("partition", "offset", "customer", "score", "birthYear", "profile_from")


def daily_risk_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean score per birth year of each event's current profile."""
    events = aggregates.distinct_events(reports.events(spark, base_dir))
    enriched = joins.with_current_birth_year(events, current_customer_profiles(spark, base_dir))
    return aggregates.daily_by_birth_year(enriched)


def risk_join_normalized_email(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship pairing matching emails case-insensitively and ignoring surrounding white space."""
    return joins.pair_normalized(decoding.birth_years(spark, base_dir), decoding.scores(spark, base_dir))


# Reference SQL (DuckDB, over views named after the tables) for the results above.
_CURRENT = with_ctes(CHANGE_DOCS_CTE, SNAPSHOT_DOCS_CTE, CURRENT_PROFILES_CTE)

CURRENT_CUSTOMER_PROFILES_SQL = _CURRENT + r"""
SELECT email, customerName, phone, birthDay, birthYear, source, updated_at FROM current_profiles"""

PROFILE_HISTORY_SQL = with_ctes(CHANGE_DOCS_CTE, PROFILE_HISTORY_CTE) + r"""
SELECT partition, "offset", email, customerName, phone, birthDay, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM history"""

CONFLICTING_PROFILES_SQL = with_ctes(CHANGE_DOCS_CTE, SNAPSHOT_DOCS_CTE) + r"""
, docs AS (
  SELECT email, birthDay FROM profiles UNION ALL SELECT email, birthDay FROM snapshot_docs
)
SELECT email, list_sort(list_distinct(list(split_part(birthDay, '-', 1)))) AS birth_years,
       count(*) AS documents
FROM docs WHERE email IS NOT NULL AND birthDay IS NOT NULL
GROUP BY email HAVING count(DISTINCT split_part(birthDay, '-', 1)) >= 2"""

PROFILE_CHANGES_SINCE_SNAPSHOT_SQL = _CURRENT + r"""
, compared AS (
  SELECT c.email, list_filter([
           CASE WHEN c.customerName IS DISTINCT FROM s.customerName THEN 'customerName' END,
           CASE WHEN c.phone IS DISTINCT FROM s.phone THEN 'phone' END,
           CASE WHEN c.birthDay IS DISTINCT FROM s.birthDay THEN 'birthDay' END], lambda x: x IS NOT NULL)
         AS changed_fields
  FROM current_profiles c JOIN snapshot_chosen s ON c.email = s.email
  WHERE c.source = 'change'
)
SELECT email, changed_fields FROM compared WHERE len(changed_fields) > 0"""

RISK_WITH_CURRENT_PROFILE_SQL = with_ctes(
    CHANGE_DOCS_CTE, SNAPSHOT_DOCS_CTE, CURRENT_PROFILES_CTE, RISK_EVENTS_CTE
) + r"""
SELECT r.partition, r."offset", r.customer, r.score, r.riskDate, c.birthYear
FROM risk_events r LEFT JOIN current_profiles c ON r.customer = c.email"""

RISK_WITH_PROFILE_AS_OF_SQL = with_ctes(
    CHANGE_DOCS_CTE, SNAPSHOT_DOCS_CTE, CURRENT_PROFILES_CTE, PROFILE_HISTORY_CTE, RISK_EVENTS_CTE
) + r"""
SELECT r.partition, r."offset", r.customer, r.score,
       split_part(CASE WHEN h.valid_from IS NOT NULL THEN h.birthDay ELSE s.birthDay END, '-', 1) AS birthYear,
       h.valid_from AS profile_from
FROM risk_events r
LEFT JOIN history h ON r.customer = h.email AND h.valid_from <= r.record_time
                   AND (h.valid_to IS NULL OR r.record_time < h.valid_to)
LEFT JOIN snapshot_chosen s ON r.customer = s.email AND h.valid_from IS NULL"""

DAILY_RISK_BY_BIRTH_YEAR_SQL = with_ctes(
    CHANGE_DOCS_CTE, SNAPSHOT_DOCS_CTE, CURRENT_PROFILES_CTE, RISK_EVENTS_CTE
) + r""",
enriched AS (
  SELECT DISTINCT r.topic, r.partition, r."offset", r.score, r.event_time, c.birthYear
  FROM risk_parsed r LEFT JOIN current_profiles c ON r.customer = c.email
)
SELECT CAST(event_time AS DATE) AS day, birthYear, count(*) AS events, avg(CAST(score AS DOUBLE)) AS mean_score
FROM enriched WHERE birthYear IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2"""

RISK_JOIN_NORMALIZED_EMAIL_SQL = with_ctes(CHANGE_DOCS_CTE, RISK_EVENTS_CTE) + r"""
SELECT b.email, b.birthYear, r.customer, r.score
FROM birth_years b JOIN risk_events r
  ON lower(regexp_replace(b.email, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(r.customer, '^\s+|\s+$', '', 'g'))"""
