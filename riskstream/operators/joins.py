"""Pairing risk scores with customer profiles.

The flagship pairing is an inner equi-join on `email = customer`: exact,
case-sensitive, many-to-many, null never matches. The same function joins two
batch tables or two streams; on streams Spark plans it as a symmetric hash join
whose state holds both sides for the whole run.

Skew. One customer may send a large share of all events. In batch, adaptive
query execution splits oversized join partitions at run time. A stream has no
adaptive re-planning, so known hot customers (for example from the
`hot_customers` report) can be passed as `hot_keys`: their score rows are spread
over `salt_buckets` sub-keys by a hash of the record coordinates, and their
profile rows are replicated once per sub-key, so every output pair is still
produced exactly once while the hot key's work is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.functions import birth_year, normalize_email

PAIR_COLUMNS = ["email", "birthYear", "customer", "score"]


def _score_salt(coordinates: Sequence[str], key: Column, hot_keys: Sequence[str], buckets: int) -> Column:
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in coordinates]), F.lit(buckets)).cast("int")
    return F.when(key.isin(list(hot_keys)), spread).otherwise(F.lit(0))


def _profile_salts(key: Column, hot_keys: Sequence[str], buckets: int) -> Column:
    return F.when(
        key.isin(list(hot_keys)), F.sequence(F.lit(0), F.lit(buckets - 1))
    ).otherwise(F.array(F.lit(0)))


def salted_equi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot_keys: Sequence[str] | None = None,
    salt_buckets: int = 1,
    right_coordinates: Sequence[str] = ("partition", "offset"),
    how: str = "inner",
) -> DataFrame:
    """Equi-join `left.left_key = right.right_key`, splitting listed hot keys.

    `right` is the large, skewed side (risk records); `left` is replicated
    `salt_buckets` times for hot keys only. Without hot keys this is a plain join.
    `how` may be inner, or left/left_anti with `right` as the replicated side
    swapped by the caller; only inner is needed for pairs.
    """
    if not hot_keys or salt_buckets <= 1:
        return left.join(right, F.col(left_key) == F.col(right_key), how)
    salted_left = left.withColumn(
        "_salt", F.explode(_profile_salts(F.col(left_key), hot_keys, salt_buckets))
    )
    salted_right = right.withColumn(
        "_rsalt", _score_salt(right_coordinates, F.col(right_key), hot_keys, salt_buckets)
    )
    joined = salted_left.join(
        salted_right,
        (F.col(left_key) == F.col(right_key)) & (F.col("_salt") == F.col("_rsalt")),
        how,
    )
    return joined.drop("_salt", "_rsalt")


def pair_birth_years_with_scores(
    birth_years: DataFrame,
    scores: DataFrame,
    hot_keys: Sequence[str] | None = None,
    salt_buckets: int = 1,
) -> DataFrame:
    """Flagship pairing: every (profile row, score row) with email = customer.

    `birth_years` has `email, birthYear`; `scores` has `customer, score` and, when
    hot keys are salted, the record coordinates `partition, offset`.
    """
    joined = salted_equi_join(
        birth_years, scores, "email", "customer", hot_keys, salt_buckets
    )
    return joined.select(*PAIR_COLUMNS)


def pair_normalized(birth_years: DataFrame, scores: DataFrame) -> DataFrame:
    """Pairs whose email and customer agree after trimming and Unicode lower-casing.

    Both sides keep their text as written; only the join key is normalized.
    """
    left = birth_years.withColumn("_k", normalize_email(F.col("email")))
    right = scores.withColumn("_rk", normalize_email(F.col("customer")))
    return left.join(right, F.col("_k") == F.col("_rk"), "inner").select(*PAIR_COLUMNS)


def with_current_birth_year(events: DataFrame, current: DataFrame) -> DataFrame:
    """Every risk event with the birth year of the current profile whose email equals its customer.

    `current` has one row per email, so the left join keeps each event exactly
    once. On a stream of events with a static `current` table this is a
    stream-static join and holds no state.
    """
    profiles = current.select(F.col("email").alias("_email"), F.col("birthYear").alias("_birthYear"))
    joined = events.join(profiles, F.col("customer") == F.col("_email"), "left")
    return joined.withColumnRenamed("_birthYear", "birthYear").drop("_email")


def with_profile_as_of(events: DataFrame, history: DataFrame, snapshot_chosen: DataFrame) -> DataFrame:
    """Each risk event with the profile version in force at its record time.

    A version covers [valid_from, valid_to); versions of one email never
    overlap, so at most one matches. Events before an email's first change
    fall back to its snapshot document. Both joins are equi-joins on the
    email with a range filter, so they shuffle on email and compare only
    within one email's few versions.
    """
    versions = history.select(
        F.col("email").alias("_v_email"),
        F.col("birthDay").alias("_v_birthDay"),
        F.col("valid_from").alias("profile_from"),
        F.col("valid_to").alias("_v_to"),
    )
    in_force = (F.col("customer") == F.col("_v_email")) & (F.col("profile_from") <= F.col("record_time")) & (
        F.col("_v_to").isNull() | (F.col("record_time") < F.col("_v_to"))
    )
    dated = events.join(versions, in_force, "left")
    fallback = snapshot_chosen.select(F.col("email").alias("_s_email"), F.col("birthDay").alias("_s_birthDay"))
    with_snapshot = dated.join(
        fallback, (F.col("customer") == F.col("_s_email")) & F.col("profile_from").isNull(), "left"
    )
    birth_day = F.when(F.col("profile_from").isNotNull(), F.col("_v_birthDay")).otherwise(F.col("_s_birthDay"))
    return with_snapshot.withColumn("birthYear", birth_year(birth_day)).drop(
        "_v_email", "_v_birthDay", "_v_to", "_s_email", "_s_birthDay"
    )
