"""Profile state: current profile per email, version history, conflicts and linked identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskstream.functions import birth_year, normalize_email, usable
from riskstream.operators.components import connected_components

PROFILE_VALUES = ["customerName", "phone", "birthDay"]


def _winner_order(source_rank: Column, updated_at: Column, partition: Column, offset: Column, member: Column) -> Column:
    return F.struct(
        source_rank.alias("source_rank"),
        updated_at.alias("updated_at"),
        partition.alias("partition"),
        offset.alias("offset"),
        member.alias("member"),
    )


def change_profile_documents(changes: DataFrame) -> DataFrame:
    """Documents of the change feed with an email, and `_order`: the greatest record time wins, then partition, then offset."""
    return changes.where(F.col("email").isNotNull()).select(
        "email",
        *PROFILE_VALUES,
        F.lit("change").alias("source"),
        F.col("timestamp").alias("updated_at"),
        _winner_order(F.lit(1), F.col("timestamp"), F.col("partition"), F.col("offset"), F.lit(None).cast("string")).alias("_order"),
    )


def snapshot_profile_documents(snapshot_docs: DataFrame) -> DataFrame:
    """Documents of the snapshot with an email, and `_order`: they come after all changes, and the greatest member text wins."""
    never = F.lit(None).cast("timestamp")
    return snapshot_docs.where(F.col("email").isNotNull()).select(
        "email",
        *PROFILE_VALUES,
        F.lit("snapshot").alias("source"),
        never.alias("updated_at"),
        _winner_order(F.lit(0), never, F.lit(None).cast("int"), F.lit(None).cast("long"), F.col("member")).alias("_order"),
    )


def profile_documents(changes: DataFrame, snapshot_docs: DataFrame) -> DataFrame:
    """Documents of both origins with non-null email and an ordering key for choosing a winner."""
    return change_profile_documents(changes).unionByName(snapshot_profile_documents(snapshot_docs))


def current_profiles(documents: DataFrame) -> DataFrame:
    """One row per email: the winning document's fields, its birth year, source and time.

    A hash aggregate picks the winner (`max_by`), combining partially before the
    shuffle. Taking a maximum is idempotent: merging the same records again, or
    merging an earlier result with new records, gives the same table.
    """
    winner = documents.groupBy("email").agg(
        F.max_by(F.struct(*PROFILE_VALUES, "source", "updated_at"), F.col("_order")).alias("_w")
    )
    return winner.select(
        "email",
        *[F.col(f"_w.{c}").alias(c) for c in PROFILE_VALUES],
        birth_year(F.col("_w.birthDay")).alias("birthYear"),
        F.col("_w.source").alias("source"),
        F.col("_w.updated_at").alias("updated_at"),
    )


def snapshot_winners(snapshot_docs: DataFrame) -> DataFrame:
    """Per email, the snapshot document with the greatest member text."""
    chosen = (
        snapshot_docs.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.max_by(F.struct(*PROFILE_VALUES), F.col("member")).alias("_w"))
    )
    return chosen.select("email", *[F.col(f"_w.{c}").alias(c) for c in PROFILE_VALUES])


def dated_records(records: DataFrame) -> DataFrame:
    """Profile records with `starts`, whether each starts a version of its email's profile, and that version's end, `valid_to`.

    Records that repeat a version stay, as a late one may still come between them and the start. Versions
    are those of `profile_history`.
    """
    key = ["timestamp", "partition", "offset"]
    order = Window.partitionBy("email").orderBy(*key)
    backwards = Window.partitionBy("email").orderBy(*[F.desc(x) for x in key]).rowsBetween(Window.unboundedPreceding, -1)
    values = F.struct(*PROFILE_VALUES)
    previous = F.lag(values).over(order)
    marked = records.withColumn("starts", previous.isNull() | ~previous.eqNullSafe(values))
    end = F.last(F.when(F.col("starts"), F.col("timestamp")), ignorenulls=True).over(backwards)
    return marked.withColumn("valid_to", F.when(F.col("starts"), end))


def profile_history(changes: DataFrame) -> DataFrame:
    """Every version of each email's profile from the change feed, with validity intervals.

    Records are deduplicated by (partition, offset) and ordered per email by
    record time, partition, offset. A record that repeats the previous record's
    values (null equals null) starts no new version.
    """
    records = (
        changes.where(F.col("email").isNotNull())
        .dropDuplicates(["partition", "offset"])
        .select("partition", "offset", "timestamp", "email", *PROFILE_VALUES)
    )
    order = Window.partitionBy("email").orderBy("timestamp", "partition", "offset")
    values = F.struct(*PROFILE_VALUES)
    previous = F.lag(values).over(order)
    starts = records.withColumn(
        "_starts", previous.isNull() | ~previous.eqNullSafe(values)
    ).where(F.col("_starts"))
    versions = starts.withColumn("valid_to", F.lead("timestamp").over(order))
    return versions.select(
        "partition",
        "offset",
        "email",
        *PROFILE_VALUES,
        F.col("timestamp").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def conflicting_birth_years(documents: DataFrame) -> DataFrame:
    """Emails whose documents carry at least two distinct birth years.

    Distinct years are gathered with a set aggregate, whose buffer holds one
    entry per distinct year, not per row.
    """
    docs = documents.where(F.col("email").isNotNull() & F.col("birthDay").isNotNull())
    grouped = docs.groupBy("email").agg(
        F.array_sort(F.collect_set(birth_year(F.col("birthDay")))).alias("birth_years"),
        F.count(F.lit(1)).alias("documents"),
    )
    return grouped.where(F.size("birth_years") >= 2)


def changed_fields(current: DataFrame, snapshot_chosen: DataFrame) -> DataFrame:
    """For emails whose current profile comes from a change and that have a snapshot document,
    the names of the fields that differ (null equals null), in field order."""
    cur = current.where(F.col("source") == "change").select(
        "email", *[F.col(c).alias(f"_cur_{c}") for c in PROFILE_VALUES]
    )
    joined = cur.join(snapshot_chosen, "email")
    names = F.array(
        *[
            F.when(~F.col(f"_cur_{c}").eqNullSafe(F.col(c)), F.lit(c))
            for c in PROFILE_VALUES
        ]
    )
    return joined.select("email", F.filter(names, lambda n: n.isNotNull()).alias("changed_fields")).where(
        F.size("changed_fields") > 0
    )


def identity_edges(documents: DataFrame) -> DataFrame:
    """(email_norm, phone) pairs, plus documents' lone usable emails with a null phone."""
    return documents.select(
        usable(normalize_email(F.col("email"))).alias("email_norm"),
        usable(F.col("phone")).alias("phone"),
    ).where(F.col("email_norm").isNotNull() | F.col("phone").isNotNull()).distinct()


def linked_identities(documents: DataFrame) -> DataFrame:
    """Connected groups of documents linked by a shared normalized email or phone, to any depth.

    Usable normalized emails and usable phones are the nodes of a graph, and every document
    joins its email to its phone. A group is named by its least email.
    """
    edges = identity_edges(documents)
    email, phone = F.concat(F.lit("0"), "email_norm"), F.concat(F.lit("1"), "phone")  # emails sort before phones
    groups = connected_components(edges.select(email.alias("email"), phone.alias("phone")))
    emails = edges.where(F.col("email_norm").isNotNull()).select("email_norm", email.alias("node")).distinct()
    labels = emails.join(groups, "node", "left").select(
        "email_norm", F.substring(F.coalesce("component", "node"), 2, 2**31 - 1).alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "email_norm", F.col("label").alias("identity"), "group_size"
    )
