"""Where customers' risk scores are heading, and how they compare with those of their peers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def score_trends(events: DataFrame) -> DataFrame:
    """Per customer with events at two times at least: `events` and `slope_per_day`, that of the line that fits the scores best.

    Times count from the customer's first event, so that events a few microseconds apart still give an exact slope.
    """
    scored = events.where("customer is not null and score is not null and event_time is not null").select("customer", "score", "event_time")
    spans = scored.groupBy("customer").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last")).where("first < last")
    days = (F.unix_micros("event_time") - F.unix_micros("first")) / F.lit(float(MICROS_PER_DAY))
    fitted = F.regr_slope(F.col("score").cast("double"), days).alias("slope_per_day")
    return scored.join(spans, "customer").groupBy("customer").agg(F.count("*").alias("events"), fitted)


def scores_against_peers(latest: DataFrame, profiles: DataFrame, years: int = 2) -> DataFrame:
    """Each customer's latest score, the number of `peers`, and the share of them with a lower score.

    Peers were born at most `years` years earlier or later. Profiles without a birth year of four digits
    are nobody's peers. No pairs are made: customers are counted by year and score, and the counts summed in order of the score.
    """
    dated = profiles.where(F.col("birthYear").rlike(r"^[0-9]{4}\z")).select(F.col("email").alias("customer"), "birthYear")
    rows = latest.select("customer", "score").join(dated, "customer").withColumn("year", F.col("birthYear").cast("int"))
    counts = rows.groupBy("year", "score").agg(F.count("*").alias("n"))
    near = counts.select("score", "n", F.explode(F.sequence(F.col("year") - years, F.col("year") + years)).alias("year"))
    near = near.groupBy("year", "score").agg(F.sum("n").alias("n"))
    by_year = Window.partitionBy("year")
    lower = F.coalesce(F.sum("n").over(by_year.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = near.select("year", "score", lower.alias("lower"), (F.sum("n").over(by_year) - 1).alias("peers"))
    share = F.when(F.col("peers") > 0, F.col("lower") / F.col("peers"))
    return rows.join(ranks, ["year", "score"]).select("customer", "birthYear", "score", "peers", share.alias("share_lower"))


def pairs_within_bounds(profiles: DataFrame, scores: DataFrame, hours: list[int]) -> DataFrame:
    """What a pairing of profiles and scores would keep if it only paired records created so many hours apart at most.

    `profiles` has `email` and `timestamp`, `scores` has `customer` and `timestamp`. Per bound: all
    `pairs` and the `kept_pairs`, the `paired_scores`, and the `lost_scores` that would have no pair left. No pairs are
    made: each profile opens a stretch of time and closes it, and a score counts the stretches that are open.
    """
    bounds = scores.sparkSession.createDataFrame([(x,) for x in hours], "bound_hours int")
    micros, reach = F.unix_micros("timestamp"), F.col("bound_hours") * F.lit(3_600_000_000)
    listed = F.explode(F.lit(list(hours))).alias("bound_hours")
    p = profiles.where("email is not null").groupBy(F.col("email").alias("key"), micros.alias("t")).agg(F.count("*").alias("n"))
    r = scores.where("customer is not null").groupBy(F.col("customer").alias("key"), micros.alias("t")).agg(F.count("*").alias("n"))
    owned = p.groupBy("key").agg(F.sum("n").alias("profiles"))
    r = r.join(owned, "key")

    def end(sign: int, place: int) -> Column:
        return F.struct((F.col("t") + sign * reach).alias("t"), F.lit(place).alias("place"), (-sign * F.col("n")).alias("step"))

    ends = F.inline(F.array(end(-1, 0), end(1, 2)))  # at one time, stretches open before a score and close after it
    stretches = p.select("key", "t", "n", listed).select("key", "bound_hours", ends)
    stretches = stretches.withColumns({"scores": F.lit(0).cast("long"), "profiles": F.lit(0).cast("long")})
    points = r.select("key", listed, "t", F.lit(1).alias("place"), F.lit(0).cast("long").alias("step"), F.col("n").alias("scores"), "profiles")
    swept = Window.partitionBy("key", "bound_hours").orderBy("t", "place").rowsBetween(Window.unboundedPreceding, 0)
    counted = stretches.unionByName(points).withColumn("open", F.sum("step").over(swept)).where("scores > 0")
    totals = counted.groupBy("bound_hours").agg(
        F.sum(F.col("scores") * F.col("profiles")).alias("pairs"),
        F.sum(F.col("scores") * F.col("open")).alias("kept_pairs"),
        F.sum("scores").alias("paired_scores"),
        F.sum(F.when(F.col("open") == 0, F.col("scores")).otherwise(0)).alias("lost_scores"),
    )
    counts = [F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("pairs", "kept_pairs", "paired_scores", "lost_scores")]
    return bounds.join(totals, "bound_hours", "left").select("bound_hours", *counts)


def score_forecasts(history: DataFrame, birth_years: DataFrame) -> DataFrame:
    """`customer` and `forecast`, the score to expect of a customer's next events.

    It lies between the customer's mean and that of people born in the same year, nearer to the first the
    more events there are, the less a customer's scores vary, and the more customers differ.
    `birth_years` has a row for each `customer` at most; customers without a year are compared with each other.
    """
    scored = history.where("customer is not null and score is not null").withColumn("score", F.col("score").cast("double"))
    customers = scored.groupBy("customer").agg(F.count("*").alias("n"), F.avg("score").alias("mean"), F.var_pop("score").alias("spread"))
    n, mean = F.col("n"), F.col("mean")
    sums = {"rows": F.sum(n), "members": F.count("*"), "squares": F.sum(n * n), "scores": F.sum(n * mean), "within": F.sum(n * F.col("spread"))}
    total = customers.agg(*[x.alias(name) for name, x in sums.items()], F.sum(n * mean * mean).alias("between")).first()
    if not total.rows:
        return customers.select("customer", mean.alias("forecast"))
    within = total.within / max(1, total.rows - total.members)
    between = total.between - total.scores**2 / total.rows - (total.members - 1) * within
    between = max(between / max(1e-9, total.rows - total.squares / total.rows), 1e-9)
    pull = within / between  # so many events weigh as much as the mean of the year

    years = customers.join(birth_years.select("customer", F.col("birthYear").alias("year")), "customer", "left")
    expected = (F.sum(n * mean) + pull * total.scores / total.rows) / (F.sum(n) + pull)
    groups = years.groupBy(F.col("year").alias("group")).agg(expected.alias("expected"))
    joined = years.join(groups, F.col("year").eqNullSafe(F.col("group")))
    return joined.select("customer", ((n * mean + pull * F.col("expected")) / (n + pull)).alias("forecast"))
