"""Approximate aggregates with bounded memory: distinct counts, quantiles, heavy hitters.

Distinct counts use Spark's HyperLogLog++ aggregate and quantiles its
Greenwald-Khanna based `percentile_approx`; both merge partial sketches, so
memory per task is bounded by the sketch, not the data. Heavy hitters use
mergeable Misra-Gries summaries computed per task (pandas over Arrow batches)
and merged by a normal aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.functions import utc_date


def approx_distinct_per_day(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customers per UTC date of event time."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy(utc_date(F.col("event_time")).alias("day"))
        .agg(F.approx_count_distinct("customer", relative_error).alias("approx_customers"))
    )


def approx_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    fractions: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q25", "q50", "q75"),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per key: exact count n and approximate quantiles with rank error about n / accuracy."""
    quantiles = F.percentile_approx(F.col(value), list(fractions), accuracy)
    grouped = (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
    )
    return grouped.select(key, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def _misra_gries(capacity: int, column: str):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].dropna().value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame(
            {column: counters.index.astype(object), "approx_records": counters.values.astype("int64")}
        )

    return summarize


def heavy_hitters(
    df: DataFrame,
    column: str = "customer",
    min_share: float = 0.01,
    error_share: float = 0.001,
) -> DataFrame:
    """Values holding at least `min_share` of all rows, with counts within `error_share` of the rows.

    Each task keeps a Misra-Gries summary of at most 1 / error_share counters,
    merging its input batch by batch; a summary undercounts a value by at most
    its task's rows / (capacity + 1). Summaries are summed per value by a normal
    aggregation, so the total undercount is at most error_share of all rows.
    Values whose estimate reaches min_share - error_share are returned: every
    value at min_share is included and none below min_share - 2 x error_share.
    """
    capacity = int(round(1 / error_share))
    total = df.count()
    summaries = df.select(column).mapInPandas(
        _misra_gries(capacity, column), f"{column} string, approx_records long"
    )
    merged = summaries.groupBy(column).agg(F.sum("approx_records").alias("approx_records"))
    threshold = (min_share - 1.0 / (capacity + 1)) * total
    return merged.where(F.col("approx_records") >= F.lit(threshold))
