"""Aggregate reports over decoded risk events and score pairs.

All grouping is done with hash aggregates that combine partially on the map
side before the shuffle, so a customer or birth year holding a large share of
the rows never gathers its raw rows into one task. Where an exact rank is
needed (medians), rows are first collapsed to counts per distinct value; only
those counts are ordered within a group.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.functions import hour_start, seconds_between, utc_date

LATE_AFTER_SECONDS = 2 * 3600


def distinct_events(events: DataFrame) -> DataFrame:
    """Decoded risk events with repeated deliveries of one record counted once.

    Deduplicates after decoding so the shuffle carries only decoded columns, not
    raw values; copies of a record are identical, so any copy can be kept.
    """
    return events.dropDuplicates(["topic", "partition", "offset"])


def score_summary(df: DataFrame, key: str) -> DataFrame:
    """Rows, scored rows, mean, least and greatest non-null score per key."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("score").alias("scored"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def exact_rank_values(
    df: DataFrame,
    key: str,
    value: str,
    ranks: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Per key: n non-null values and, for each name, the ceil(p n)-th smallest value.

    `ranks` maps an output name to a fraction p given as (numerator, denominator),
    so ceil(p n) is computed in exact integer arithmetic. Rows are first counted
    per (key, value); only these counts are ordered within a key.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ordered = Window.partitionBy(key).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(key)
    running = counts.select(
        key,
        value,
        F.sum("_c").over(ordered).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    picks = []
    for name, (num, den) in ranks.items():
        target = F.floor((F.col("_n") * num + (den - 1)) / den)
        picks.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return running.groupBy(key).agg(F.first("_n").cast("long").alias("n"), *picks)


def zscore_outliers(pairs: DataFrame, key: str = "birthYear", limit: float = 3.0) -> DataFrame:
    """Rows whose score lies more than `limit` population standard deviations from the key's mean.

    The per-key statistics table is joined back; adaptive execution broadcasts
    it when its measured size is small and falls back to a shuffle join otherwise.
    """
    scored = pairs.where(F.col("score").isNotNull())
    stats = scored.groupBy(key).agg(
        F.avg(F.col("score").cast("double")).alias("_m"),
        F.stddev_pop(F.col("score").cast("double")).alias("_s"),
    )
    joined = scored.join(stats, key)
    z = (F.col("score").cast("double") - F.col("_m")) / F.col("_s")
    return joined.where((F.col("_s") > 0) & (F.abs(F.col("score") - F.col("_m")) > limit * F.col("_s"))).select(
        "email", key, "score", z.alias("z")
    )


def score_histogram(scores: DataFrame, width: float = 5.0) -> DataFrame:
    """Counts of non-null scores in bins `width` points wide, bin_start = width * floor(score / width)."""
    bin_start = (F.floor(F.col("score").cast("double") / width) * width).cast("double")
    return (
        scores.where(F.col("score").isNotNull())
        .groupBy(bin_start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("scores"))
    )


def customer_stats(events: DataFrame) -> DataFrame:
    """Per customer: events, scored events, mean/min/max score and event-time span."""
    return (
        events.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("score").alias("scored"),
            F.avg(F.col("score").cast("double")).alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def latest_per_customer(events: DataFrame) -> DataFrame:
    """Each customer's row with the greatest event time (then record time, partition, offset)."""
    ordering = F.struct("event_time", "record_time", "partition", "offset")
    latest = (
        events.where(
            F.col("customer").isNotNull()
            & F.col("score").isNotNull()
            & F.col("event_time").isNotNull()
        )
        .groupBy("customer")
        .agg(F.max_by(F.struct("score", "event_time", "partition", "offset"), ordering).alias("_l"))
    )
    return latest.select(
        "customer",
        F.col("_l.score").alias("score"),
        F.col("_l.event_time").alias("event_time"),
        F.col("_l.partition").alias("partition"),
        F.col("_l.offset").alias("offset"),
    )


def top_mean_customers(events: DataFrame, min_events: int = 20, top: int = 10) -> DataFrame:
    """The `top` customers by mean score among those with at least `min_events` scored records.

    Ties break by larger n, then smaller customer. The ordering is a top-k
    (each task keeps its best `top` rows before a final merge), not a full sort.
    """
    per_customer = (
        events.where(F.col("customer").isNotNull() & F.col("score").isNotNull())
        .groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col("score").cast("double")).alias("mean_score"),
        )
        .where(F.col("n") >= min_events)
    )
    order = [F.col("mean_score").desc(), F.col("n").desc(), F.col("customer").asc()]
    best = per_customer.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer", "n", "mean_score")


def share_at_least(counts: DataFrame, total: int, min_share: float) -> DataFrame:
    """Rows of (customer, records) whose records are at least `min_share` of `total`, with the share."""
    share = Fraction(min_share).limit_denominator(1_000_000)
    exact = F.col("records") * F.lit(share.denominator) >= F.lit(total * share.numerator)
    return counts.where(exact).select(
        "customer",
        "records",
        (F.col("records") / F.lit(float(total))).alias("share"),
    )


def hot_customers(scores: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least `min_share` of all rows (null customers count in the total).

    The total is one number computed first; the result has at most 1 / min_share rows.
    """
    total = scores.count()
    counts = (
        scores.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return share_at_least(counts, total, min_share)


def unmatched_customers(scores: DataFrame, birth_years: DataFrame) -> DataFrame:
    """Customers in scores whose name equals no profile email, with event and null-score counts.

    Scores are aggregated per customer first, so the anti-join sees one row per customer.
    """
    per_customer = (
        scores.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("score").isNull()).alias("null_scores"),
        )
    )
    emails = birth_years.select(F.col("email").alias("customer")).distinct()
    return per_customer.join(emails, "customer", "left_anti")


def profiles_without_risk(birth_years: DataFrame, scores: DataFrame) -> DataFrame:
    """Profile emails that no non-null risk customer refers to, with their profile rows."""
    per_email = birth_years.groupBy("email").agg(F.count(F.lit(1)).alias("profile_rows"))
    customers = (
        scores.where(F.col("customer").isNotNull()).select(F.col("customer").alias("email")).distinct()
    )
    return per_email.where(F.col("email").isNotNull()).join(customers, "email", "left_anti")


def is_late(event_time: Column, record_time: Column, seconds: int = LATE_AFTER_SECONDS) -> Column:
    """True when the event time lies more than `seconds` before the record time."""
    return F.unix_micros(event_time) < F.unix_micros(record_time) - F.lit(seconds * 1_000_000)


def late_events(events: DataFrame) -> DataFrame:
    """Records whose event time is more than two hours before their record time."""
    return events.where(
        F.col("event_time").isNotNull() & is_late(F.col("event_time"), F.col("record_time"))
    ).select(
        "partition",
        "offset",
        "customer",
        "score",
        "event_time",
        "record_time",
        seconds_between(F.col("record_time"), F.col("event_time")).alias("delay_seconds"),
    )


def ingest_delay_by_hour(events: DataFrame) -> DataFrame:
    """Per UTC hour of record time: records, mean and max delay, and late records."""
    delay = seconds_between(F.col("record_time"), F.col("event_time"))
    return (
        events.where(F.col("event_time").isNotNull())
        .withColumn("_delay", delay)
        .groupBy(hour_start(F.col("record_time")).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("_delay").alias("mean_delay_seconds"),
            F.max("_delay").alias("max_delay_seconds"),
            F.count_if(F.col("_delay") > LATE_AFTER_SECONDS).alias("late"),
        )
    )


def daily_summary(events: DataFrame) -> DataFrame:
    """Per UTC date of event time: events, distinct customers and mean score."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("customer").alias("customers"),
            F.avg(F.col("score").cast("double")).alias("mean_score"),
        )
    )


def daily_by_birth_year(events: DataFrame) -> DataFrame:
    """Per (UTC date of event time, birthYear): events and mean score."""
    return (
        events.where(F.col("birthYear").isNotNull() & F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("day"), "birthYear")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg(F.col("score").cast("double")).alias("mean_score"),
        )
    )
