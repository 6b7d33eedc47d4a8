"""Streaming jobs over the captured topics: ingest, deduplicate, publish, window and alert.

Jobs that publish records run as Structured Streaming queries into folder
sinks (exactly once) under the session's checkpoint directory and return what
was committed. Event-time jobs (windows, sessions, alerts) emit each result once, after the
watermark has passed it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions import birth_year
from riskstream.operators import joins, profiles, risk
from riskstream.plans.live import RISK_TOPIC, change_topic_stream, risk_topic_stream
from riskstream.plans.sql_fragments import CHANGE_DOCS_CTE, RISK_EVENTS_CTE, with_ctes
from riskstream.sources import captures, stream_topic_files
from riskstream.storage import run_folder
from riskstream.streaming import operators as stream_ops
from riskstream.streaming.runner import RunFolders, run_stream, run_to_folder


def ingest_change_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every change-topic record, unchanged, in a raw folder table."""
    return run_stream(spark, "ingest_change_topic", change_topic_stream(spark, base_dir))


def ingest_risk_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land every risk-topic record, unchanged, in a raw folder table."""
    return run_stream(spark, "ingest_risk_topic", risk_topic_stream(spark, base_dir))


def dedupe_risk_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk records with repeated deliveries dropped, deduplicated across batches and restarts."""
    return run_stream(
        spark, "dedupe_risk_records", stream_ops.dedupe_records(risk_topic_stream(spark, base_dir))
    )


def keyed_risk_by_birth_year_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming plan: the flagship pairing as keyed JSON records."""
    pairs = joins.pair_birth_years_with_scores(
        profiles.customer_birth_years(change_topic_stream(spark, base_dir)),
        risk.risk_scores(risk_topic_stream(spark, base_dir)),
    )
    return stream_ops.keyed_pairs(pairs)


def publish_risk_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every flagship pair as a keyed JSON record to a folder, with a checkpoint."""
    return run_stream(spark, "publish_risk_by_birth_year", keyed_risk_by_birth_year_stream(spark, base_dir))


def publish_to_folders(spark: SparkSession, change_path: str, risk_path: str, folders: RunFolders) -> DataFrame:
    """Run the publishing job once over topic folders into `folders`; rerun to resume.

    Each run drains what the source folders hold, then stops; the checkpoint
    keeps the files already read and the join state, so a later run on the same
    folders publishes only the pairs the new input completes.
    """
    pairs = joins.pair_birth_years_with_scores(
        profiles.customer_birth_years(stream_topic_files(spark, change_path)),
        risk.risk_scores(stream_topic_files(spark, risk_path)),
    )
    return run_to_folder(spark, stream_ops.keyed_pairs(pairs), folders)


def republish_clean_risk_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one canonical keyed JSON record per valid, distinct risk record."""
    records = stream_ops.dedupe_records(risk_topic_stream(spark, base_dir))
    keyed = stream_ops.keyed_clean_events(risk.parse_risk_events(records))
    return run_stream(spark, "republish_clean_risk_events", keyed)


def risk_by_birth_year_deduped_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming plan: distinct profiles joined with distinct risk records."""
    birth_years = profiles.customer_birth_years(change_topic_stream(spark, base_dir)).dropDuplicates(
        ["email", "birthYear"]
    )
    records = stream_ops.dedupe_records(risk_topic_stream(spark, base_dir))
    scores = risk.parse_risk_events(records).select("partition", "offset", "customer", "score")
    joined = birth_years.join(scores, F.col("email") == F.col("customer"), "inner")
    return joined.select("partition", "offset", "birthYear", "email", "customer", "score")


def risk_by_birth_year_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship pairing with both streams deduplicated before the join, across restarts."""
    return run_stream(spark, "risk_by_birth_year_deduped", risk_by_birth_year_deduped_stream(spark, base_dir))


def time_bounded_risk_join_stream(changes: DataFrame, events: DataFrame) -> DataFrame:
    """Streaming plan: pairs whose risk record is created within [-1 hour, +7 days] of the profile record."""
    complete = profiles.decode_customer_profiles(changes).where("email is not null and birthDay is not null")
    complete = complete.select("email", birth_year(F.col("birthDay")).alias("birthYear"), "timestamp")
    return stream_ops.bounded_pairs(complete, risk.risk_scores(events, "timestamp"))


def time_bounded_risk_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship join with state bounded by record time: scores within seven days after a profile."""
    return run_stream(
        spark, "time_bounded_risk_join", time_bounded_risk_join_stream(change_topic_stream(spark, base_dir), risk_topic_stream(spark, base_dir))
    )


def risk_events_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming plan: distinct risk records, decoded."""
    return risk.parse_risk_events(stream_ops.dedupe_records(risk_topic_stream(spark, base_dir)))


def run_to_last_window(
    spark: SparkSession, job: str, risk_topic: str, operator: Callable[[DataFrame], DataFrame], delay: str, on_time: bool = True,
    files_per_batch: int | None = None, distinct: bool = True,
) -> DataFrame:
    """What an event-time operator gives for all records of a topic, run as a stream.

    A stream only emits what can't change any more, and the last windows of a topic stay open as long as more may
    come. So once all records are read, the job goes on with a row that is later than any event, and closes them.
    Operators that drop repeated deliveries themselves don't need `distinct`, which keeps every record's key in state.
    """
    folders, ends = RunFolders.fresh(spark, job), f"{run_folder(spark, job)}/ends"
    last = stream_ops.end_of_events(spark)
    for rows in (last.limit(0), last):
        rows.write.mode("append").parquet(ends)
        events = risk.parse_risk_events(stream_topic_files(spark, risk_topic, files_per_batch))
        events = stream_ops.on_time_events(events) if on_time else events
        dated = stream_ops.dated_events(events, delay, spark.readStream.schema(last.schema).parquet(ends), distinct)
        found = run_to_folder(spark, operator(dated), folders)
    return found


def risk_jump_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for score moves of fifteen points or more between a customer's consecutive events, late ones included."""
    topic = captures(base_dir, RISK_TOPIC)
    return run_to_last_window(
        spark, "risk_jump_alerts", topic, stream_ops.score_jump_alerts, stream_ops.ANY_EVENT_DELAY, on_time=False, distinct=False
    )


def hourly_risk_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly event counts and mean scores by event time, late events left out; each hour is emitted once."""
    topic = captures(base_dir, RISK_TOPIC)
    return run_to_last_window(spark, "hourly_risk_windows", topic, stream_ops.windowed_scores, stream_ops.DEFAULT_EVENT_DELAY)


def sliding_risk_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hour windows sliding every fifteen minutes, late events left out; each is emitted once."""

    def windows(events: DataFrame) -> DataFrame:
        return stream_ops.windowed_scores(events, "1 hour", "15 minutes")

    return run_to_last_window(spark, "sliding_risk_windows", captures(base_dir, RISK_TOPIC), windows, stream_ops.DEFAULT_EVENT_DELAY)


def customer_risk_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity sessions per customer, late events left out; each is emitted once, when nothing can extend it."""
    topic = captures(base_dir, RISK_TOPIC)
    return run_to_last_window(spark, "customer_risk_sessions", topic, stream_ops.activity_sessions, stream_ops.DEFAULT_EVENT_DELAY)


def late_events_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming plan: the late side output of the windowed jobs."""
    from riskstream.operators.aggregates import late_events

    return late_events(risk_events_stream(spark, base_dir))


def late_risk_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late risk events written to their own folder by the streaming side output."""
    return run_stream(spark, "late_risk_events", late_events_stream(spark, base_dir))


# Reference SQL (DuckDB, over views named after the tables) for the results above.
_DISTINCT = with_ctes(RISK_EVENTS_CTE) + r""",
distinct_events AS (
  SELECT DISTINCT topic, partition, "offset", record_time, customer, score, riskDate, event_time
  FROM risk_parsed
),
kept AS (
  SELECT * FROM distinct_events
  WHERE event_time IS NOT NULL AND epoch_us(event_time) >= epoch_us(record_time) - 7200000000
)
"""

INGEST_CHANGE_TOPIC_SQL = "SELECT * FROM change_topic"

INGEST_RISK_TOPIC_SQL = "SELECT * FROM risk_topic"

DEDUPE_RISK_RECORDS_SQL = "SELECT DISTINCT * FROM risk_topic"

HOURLY_RISK_WINDOWS_SQL = _DISTINCT + r"""
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, count(score) AS scored, avg(CAST(score AS DOUBLE)) AS mean_score
FROM kept GROUP BY 1, 2"""

SLIDING_RISK_WINDOWS_SQL = _DISTINCT + r""",
slots AS (
  SELECT *, make_timestamptz(CAST(floor(epoch_us(event_time) / 900000000) AS BIGINT) * 900000000) AS slot
  FROM kept
),
memberships AS (
  SELECT slots.*, slot - to_minutes(15 * k) AS window_start
  FROM slots, (SELECT unnest(range(0, 4)) AS k)
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, count(score) AS scored, avg(CAST(score AS DOUBLE)) AS mean_score
FROM memberships GROUP BY 1, 2"""

CUSTOMER_RISK_SESSIONS_SQL = _DISTINCT + r""",
ordered AS (
  SELECT *, lag(event_time) OVER (PARTITION BY customer ORDER BY event_time) AS previous_time
  FROM kept WHERE customer IS NOT NULL
),
numbered AS (
  SELECT *, sum(CASE WHEN previous_time IS NULL OR event_time - previous_time > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END) OVER (PARTITION BY customer ORDER BY event_time
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered
)
SELECT customer, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, avg(CAST(score AS DOUBLE)) AS mean_score
FROM numbered GROUP BY customer, session_no"""

RISK_JUMP_ALERTS_SQL = _DISTINCT + r""",
ordered AS (
  SELECT *, lag(score) OVER (PARTITION BY customer ORDER BY event_time, record_time, partition, "offset")
         AS previous_score
  FROM distinct_events
  WHERE customer IS NOT NULL AND score IS NOT NULL AND event_time IS NOT NULL
)
SELECT partition, "offset", customer, event_time, score, previous_score,
       CAST(score AS DOUBLE) - CAST(previous_score AS DOUBLE) AS change
FROM ordered
WHERE previous_score IS NOT NULL AND abs(CAST(score AS DOUBLE) - CAST(previous_score AS DOUBLE)) >= 15"""

TIME_BOUNDED_RISK_JOIN_SQL = with_ctes(CHANGE_DOCS_CTE, RISK_EVENTS_CTE) + r""",
timed_profiles AS (
  SELECT email, split_part(birthDay, '-', 1) AS birthYear, "timestamp" AS profile_time
  FROM profiles WHERE email IS NOT NULL AND birthDay IS NOT NULL
)
SELECT p.email, p.birthYear, r.customer, r.score, p.profile_time, r.record_time AS risk_time
FROM timed_profiles p JOIN risk_events r
  ON p.email = r.customer
 AND r.record_time >= p.profile_time - INTERVAL 1 HOUR
 AND r.record_time <= p.profile_time + INTERVAL 7 DAY"""
