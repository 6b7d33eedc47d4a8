"""Reports on where risk scores are heading, and on what the feeds hold and a bounded join would lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.functions import iso_instant, utf8_text
from riskstream.operators import inventory, outlook, profiles, risk
from riskstream.plans import decoding, reports
from riskstream.plans import profiles as profile_plans
from riskstream.plans.live import DELIVERIES
from riskstream.plans.sql_fragments import CHANGE_DOCS_CTE, CURRENT_PROFILES_CTE, RISK_EVENTS_CTE, SNAPSHOT_DOCS_CTE, with_ctes
from riskstream.sources import read_topic

#: Hours after which a bounded join might forget records: from an hour to four weeks.
BOUNDS = [1, 24, 168, 336, 672]


def risk_trend_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The slope of each customer's score over time, each distinct event counted once."""
    events = decoding.dedupe_risk_events(spark, base_dir)
    return outlook.score_trends(events.withColumn("event_time", iso_instant(F.col("riskDate"))))


def customer_risk_vs_peers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people of about the same age have a lower latest score."""
    return outlook.scores_against_peers(reports.latest_risk_per_customer(spark, base_dir), profile_plans.current_customer_profiles(spark, base_dir))


def pairs_lost_by_time_bound(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the pairing of scores and birth years would lose by forgetting records after some hours."""
    complete = profile_plans.change_documents(spark, base_dir).where("email is not null and birthDay is not null")
    scores = risk.risk_scores(decoding.risk_records(spark, base_dir), "timestamp")
    return outlook.pairs_within_bounds(complete.select("email", "timestamp"), scores, BOUNDS)


def message_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """All JSON fields in the messages of both topics and in the documents that change records carry."""
    changes = profiles.envelope_steps(decoding.change_records(spark, base_dir))
    carried = F.array(
        F.struct(F.lit("change").alias("kind"), utf8_text("value").alias("message")),
        F.struct(F.lit("document").alias("kind"), utf8_text("_doc_bytes").alias("message")),
    )
    events = decoding.risk_records(spark, base_dir).select(F.lit("event").alias("kind"), utf8_text("value").alias("message"))
    return inventory.message_fields(changes.select(F.inline(carried)).unionByName(events))


def forecast_customer_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's expected score, with the number and mean of those that the next delivery brings."""
    history, following = (
        risk.risk_scores(read_topic(spark, base_dir, name), "partition", "offset").dropDuplicates(["partition", "offset"]) for name in DELIVERIES
    )
    current = profile_plans.current_customer_profiles(spark, base_dir).select(F.col("email").alias("customer"), "birthYear")
    forecasts = outlook.score_forecasts(history, current)
    new = following.join(history.select("partition", "offset"), ["partition", "offset"], "left_anti").where("score is not null")
    seen = new.groupBy("customer").agg(F.count("*").alias("new_records"), F.avg(F.col("score").cast("double")).alias("new_mean"))
    return forecasts.join(seen, "customer", "left").select("customer", "forecast", F.coalesce("new_records", F.lit(0)).alias("new_records"), "new_mean")


# Reference SQL (DuckDB, over views named after the tables) for the results above.
RISK_TREND_PER_CUSTOMER_SQL = with_ctes(RISK_EVENTS_CTE) + r""",
distinct_scores AS (
  SELECT DISTINCT customer, score, riskDate, event_time FROM risk_parsed
  WHERE customer IS NOT NULL AND score IS NOT NULL AND event_time IS NOT NULL
),
timed AS (SELECT *, epoch_us(event_time) - min(epoch_us(event_time)) OVER (PARTITION BY customer) AS t FROM distinct_scores)
SELECT customer, count(*) AS events, regr_slope(CAST(score AS DOUBLE), t / 86400000000.0) AS slope_per_day
FROM timed GROUP BY customer HAVING count(DISTINCT t) > 1"""

CUSTOMER_RISK_VS_PEERS_SQL = with_ctes(CHANGE_DOCS_CTE, SNAPSHOT_DOCS_CTE, CURRENT_PROFILES_CTE, RISK_EVENTS_CTE) + r""",
latest AS (
  SELECT customer, score FROM risk_parsed WHERE customer IS NOT NULL AND score IS NOT NULL AND event_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer ORDER BY event_time DESC, record_time DESC, partition DESC, "offset" DESC) = 1
),
dated AS (
  SELECT customer, birthYear, score, CAST(birthYear AS INTEGER) AS y
  FROM latest JOIN current_profiles ON customer = email WHERE regexp_matches(birthYear, '^[0-9]{4}$')
)
SELECT a.customer, a.birthYear, a.score, count(b.customer) AS peers,
       count(*) FILTER (b.score < a.score) / nullif(count(b.customer), 0) AS share_lower
FROM dated a LEFT JOIN dated b ON abs(a.y - b.y) <= 2 AND a.customer <> b.customer
GROUP BY ALL"""

PAIRS_LOST_BY_TIME_BOUND_SQL = with_ctes(CHANGE_DOCS_CTE, RISK_EVENTS_CTE) + r""",
scores AS (SELECT row_number() OVER () AS id, customer, record_time FROM risk_events WHERE customer IS NOT NULL),
apart AS (
  SELECT id, abs(epoch_us(record_time) - epoch_us("timestamp")) AS d
  FROM scores JOIN profiles ON customer = email WHERE birthDay IS NOT NULL
),
bounds AS (SELECT CAST(unnest([1, 24, 168, 336, 672]) AS INTEGER) AS bound_hours)
SELECT bound_hours, count(id) AS pairs, count(*) FILTER (d <= bound_hours * 3600000000) AS kept_pairs, count(DISTINCT id) AS paired_scores,
       count(DISTINCT id) - count(DISTINCT id) FILTER (d <= bound_hours * 3600000000) AS lost_scores
FROM bounds LEFT JOIN apart ON true GROUP BY 1"""
