"""Batch reports over the risk topic, the change feed and their pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.operators import aggregates, joins, models, sketches
from riskstream.operators import risk as risk_ops
from riskstream.plans import decoding
from riskstream.plans.sql_fragments import CHANGE_DOCS_CTE, PAIRS_CTE, RISK_EVENTS_CTE, with_ctes

BIRTH_YEAR_QUANTILES = {"median_score": (1, 2), "p90_score": (9, 10)}


def events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded risk events, repeats included."""
    return risk_ops.parse_risk_events(decoding.risk_records(spark, base_dir))


def distinct_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded risk events with each record counted once."""
    return aggregates.distinct_events(events(spark, base_dir))


def pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch flagship pairing (email, birthYear, customer, score), repeats included."""
    return joins.pair_birth_years_with_scores(
        decoding.birth_years(spark, base_dir), decoding.scores(spark, base_dir)
    )


def deduped_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (email, birthYear) profiles paired with distinct risk records."""
    profiles = decoding.birth_years(spark, base_dir).distinct()
    scores = risk_ops.risk_scores(decoding.risk_records(spark, base_dir), "topic", "partition", "offset")
    records = aggregates.distinct_events(scores).select("partition", "offset", "customer", "score")
    joined = profiles.join(records, F.col("email") == F.col("customer"), "inner")
    return joined.select("partition", "offset", "birthYear", "email", "customer", "score")


def mean_risk_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs, scored pairs, mean, least and greatest score per birth year."""
    return aggregates.score_summary(pairs(spark, base_dir), "birthYear")


def median_risk_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and 90th percentile of paired scores per birth year, no interpolation."""
    return aggregates.exact_rank_values(
        pairs(spark, base_dir), "birthYear", "score", BIRTH_YEAR_QUANTILES
    )


def risk_stats_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: events, scored events, score range, mean and event-time span."""
    return aggregates.customer_stats(events(spark, base_dir))


def latest_risk_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's most recent scored event by event time."""
    return aggregates.latest_per_customer(events(spark, base_dir))


def top_risk_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten customers with the highest mean score among those with twenty or more scored records."""
    return aggregates.top_mean_customers(distinct_events(spark, base_dir))


def hot_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers holding at least one percent of all risk records."""
    return aggregates.hot_customers(decoding.scores(spark, base_dir))


def risk_score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded scores in bins five points wide."""
    return aggregates.score_histogram(decoding.scores(spark, base_dir))


def score_outliers_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired scores more than three standard deviations from their birth year's mean."""
    return aggregates.zscore_outliers(pairs(spark, base_dir))


def unmatched_risk_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk customers matching no decoded profile email, with event counts."""
    return aggregates.unmatched_customers(
        decoding.scores(spark, base_dir), decoding.birth_years(spark, base_dir)
    )


def profiles_without_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile emails that no risk event names."""
    return aggregates.profiles_without_risk(
        decoding.birth_years(spark, base_dir), decoding.scores(spark, base_dir)
    )


def late_risk_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct risk records whose event time is over two hours before their record time."""
    return aggregates.late_events(distinct_events(spark, base_dir))


def ingest_delay_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay from event time to record time per UTC hour of record time."""
    return aggregates.ingest_delay_by_hour(distinct_events(spark, base_dir))


def daily_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, distinct customers and mean score per UTC date of event time."""
    return aggregates.daily_summary(distinct_events(spark, base_dir))


def approx_distinct_customers_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per UTC date of event time (HyperLogLog++)."""
    return sketches.approx_distinct_per_day(distinct_events(spark, base_dir))


def approx_score_quantiles_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of paired scores per birth year."""
    return sketches.approx_quantiles(pairs(spark, base_dir), "birthYear", "score")


def approx_heavy_hitter_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers sending at least one percent of risk records, from Misra-Gries summaries."""
    return sketches.heavy_hitters(decoding.scores(spark, base_dir))


def risk_by_birth_year_deduped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship pairing with redeliveries and repeated profile writes removed."""
    return deduped_pairs(spark, base_dir)


def stratified_risk_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to fifty deduplicated pairs per birth year, drawn uniformly."""
    return models.stratified_sample(
        deduped_pairs(spark, base_dir), "birthYear", 50, ["partition", "offset", "email"]
    )


def risk_score_trend_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of score against four-digit birth year."""
    rows = deduped_pairs(spark, base_dir).where(
        F.col("score").isNotNull() & F.col("birthYear").rlike("^[0-9]{4}$")
    )
    return models.linear_trend(rows.withColumn("year", F.col("birthYear").cast("int")), "year", "score")


def customer_risk_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-means risk groups of customers by birth year, event count and mean score.

    Features per (customer, birthYear) with a four-digit year: the year, the
    log of its distinct scored records and their mean score.
    """
    rows = deduped_pairs(spark, base_dir).where(
        F.col("score").isNotNull() & F.col("birthYear").rlike("^[0-9]{4}$")
    )
    features = rows.groupBy("customer", "birthYear").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
    ).select(
        "customer",
        "birthYear",
        "events",
        "mean_score",
        F.col("birthYear").cast("double").alias("_year"),
        F.log1p(F.col("events").cast("double")).alias("_log_events"),
    )
    clustered = models.cluster_customers(features, ["_year", "_log_events", "mean_score"])
    return clustered.select(
        "customer", "birthYear", "events", "mean_score", F.col("cluster").cast("int").alias("cluster")
    )


# Reference SQL (DuckDB, over views named after the tables) for the results above.
_PAIRS = with_ctes(CHANGE_DOCS_CTE, RISK_EVENTS_CTE, PAIRS_CTE)
_EVENTS = with_ctes(RISK_EVENTS_CTE)
_DISTINCT_EVENTS = r""",
distinct_events AS (
  SELECT DISTINCT topic, partition, "offset", record_time, customer, score, riskDate, event_time
  FROM risk_parsed
)
"""

MEAN_RISK_BY_BIRTH_YEAR_SQL = _PAIRS + r"""
SELECT birthYear, count(*) AS pairs, count(score) AS scored, avg(CAST(score AS DOUBLE)) AS mean_score,
       min(score) AS min_score, max(score) AS max_score
FROM pairs GROUP BY birthYear"""

MEDIAN_RISK_BY_BIRTH_YEAR_SQL = _PAIRS + r""",
ranked AS (
  SELECT birthYear, score, row_number() OVER (PARTITION BY birthYear ORDER BY score) AS rn,
         count(*) OVER (PARTITION BY birthYear) AS n
  FROM pairs WHERE score IS NOT NULL
)
SELECT birthYear, n, min(CASE WHEN rn = (n + 1) // 2 THEN score END) AS median_score,
       min(CASE WHEN rn = (9 * n + 9) // 10 THEN score END) AS p90_score
FROM ranked GROUP BY birthYear, n"""

RISK_STATS_PER_CUSTOMER_SQL = _EVENTS + r"""
SELECT customer, count(*) AS events, count(score) AS scored, avg(CAST(score AS DOUBLE)) AS mean_score,
       min(score) AS min_score, max(score) AS max_score, min(event_time) AS first_event,
       max(event_time) AS last_event
FROM risk_parsed WHERE customer IS NOT NULL GROUP BY customer"""

LATEST_RISK_PER_CUSTOMER_SQL = _EVENTS + r"""
SELECT customer, arg_max(score, (event_time, record_time, partition, "offset")) AS score,
       max(event_time) AS event_time,
       arg_max(partition, (event_time, record_time, partition, "offset")) AS partition,
       arg_max("offset", (event_time, record_time, partition, "offset")) AS "offset"
FROM risk_parsed
WHERE customer IS NOT NULL AND score IS NOT NULL AND event_time IS NOT NULL
GROUP BY customer"""

TOP_RISK_CUSTOMERS_SQL = _EVENTS + _DISTINCT_EVENTS + r""",
per_customer AS (
  SELECT customer, count(*) AS n, avg(CAST(score AS DOUBLE)) AS mean_score
  FROM distinct_events WHERE customer IS NOT NULL AND score IS NOT NULL
  GROUP BY customer HAVING count(*) >= 20
)
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC, n DESC, customer) AS INTEGER) AS rank,
       customer, n, mean_score
FROM per_customer ORDER BY rank LIMIT 10"""

HOT_CUSTOMERS_SQL = _EVENTS + r"""
SELECT customer, count(*) AS records, count(*) / (SELECT count(*) FROM risk_topic) AS share
FROM risk_events WHERE customer IS NOT NULL
GROUP BY customer HAVING count(*) * 100 >= (SELECT count(*) FROM risk_topic)"""

RISK_SCORE_HISTOGRAM_SQL = _EVENTS + r"""
SELECT CAST(5 * floor(CAST(score AS DOUBLE) / 5) AS DOUBLE) AS bin_start, count(*) AS scores
FROM risk_events WHERE score IS NOT NULL GROUP BY 1"""

SCORE_OUTLIERS_BY_BIRTH_YEAR_SQL = _PAIRS + r""",
stats AS (
  SELECT birthYear, avg(CAST(score AS DOUBLE)) AS m, stddev_pop(CAST(score AS DOUBLE)) AS sd
  FROM pairs WHERE score IS NOT NULL GROUP BY birthYear
)
SELECT p.email, p.birthYear, p.score, (CAST(p.score AS DOUBLE) - s.m) / s.sd AS z
FROM pairs p JOIN stats s ON p.birthYear = s.birthYear
WHERE p.score IS NOT NULL AND s.sd > 0 AND abs(p.score - s.m) > 3 * s.sd"""

UNMATCHED_RISK_CUSTOMERS_SQL = with_ctes(CHANGE_DOCS_CTE, RISK_EVENTS_CTE) + r"""
SELECT customer, count(*) AS events, count(*) FILTER (WHERE score IS NULL) AS null_scores
FROM risk_events r
WHERE customer IS NOT NULL AND NOT EXISTS (SELECT 1 FROM birth_years b WHERE b.email = r.customer)
GROUP BY customer"""

PROFILES_WITHOUT_RISK_SQL = with_ctes(CHANGE_DOCS_CTE, RISK_EVENTS_CTE) + r"""
SELECT email, count(*) AS profile_rows
FROM birth_years b
WHERE NOT EXISTS (SELECT 1 FROM risk_events r WHERE r.customer = b.email)
GROUP BY email"""

LATE_RISK_EVENTS_SQL = _EVENTS + _DISTINCT_EVENTS + r"""
SELECT partition, "offset", customer, score, event_time, record_time,
       (epoch_us(record_time) - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM distinct_events
WHERE event_time IS NOT NULL AND epoch_us(event_time) < epoch_us(record_time) - 7200000000"""

INGEST_DELAY_BY_HOUR_SQL = _EVENTS + _DISTINCT_EVENTS + r""",
delays AS (
  SELECT record_time, (epoch_us(record_time) - epoch_us(event_time)) / 1e6 AS delay
  FROM distinct_events WHERE event_time IS NOT NULL
)
SELECT date_trunc('hour', record_time) AS hour_start, count(*) AS records,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE delay > 7200) AS late
FROM delays GROUP BY 1"""

DAILY_RISK_SUMMARY_SQL = _EVENTS + _DISTINCT_EVENTS + r"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS events, count(DISTINCT customer) AS customers,
       avg(CAST(score AS DOUBLE)) AS mean_score
FROM distinct_events WHERE event_time IS NOT NULL GROUP BY 1"""

_DEDUPED_PAIRS = r""",
profile_pairs AS (SELECT DISTINCT email, birthYear FROM birth_years),
risk_records AS (SELECT DISTINCT topic, partition, "offset", customer, score FROM risk_events),
deduped_pairs AS (
  SELECT r.partition, r."offset", p.birthYear, p.email, r.customer, r.score
  FROM profile_pairs p JOIN risk_records r ON p.email = r.customer
)
"""

RISK_BY_BIRTH_YEAR_DEDUPED_SQL = (
    with_ctes(CHANGE_DOCS_CTE, RISK_EVENTS_CTE)
    + _DEDUPED_PAIRS
    + 'SELECT partition, "offset", birthYear, email, customer, score FROM deduped_pairs'
)

RISK_SCORE_TREND_BY_BIRTH_YEAR_SQL = (
    with_ctes(CHANGE_DOCS_CTE, RISK_EVENTS_CTE)
    + _DEDUPED_PAIRS
    + r"""
SELECT count(*) AS n, regr_slope(score, year) AS slope, regr_intercept(score, year) AS intercept,
       regr_r2(score, year) AS r2
FROM (
  SELECT CAST(score AS DOUBLE) AS score, CAST(birthYear AS DOUBLE) AS year FROM deduped_pairs
  WHERE score IS NOT NULL AND regexp_matches(birthYear, '^[0-9]{4}$')
)"""
)
