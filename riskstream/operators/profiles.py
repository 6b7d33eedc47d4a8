"""Change-feed decoding: envelopes, embedded customer documents and birth years.

The chain for one change record is: value bytes -> UTF-8 text -> envelope JSON
-> entry 0 of `zSetEntries` -> strict base64 -> UTF-8 bytes -> customer JSON.
Every step is a built-in expression; a record that fails a step drops out (or,
in `quarantine.py`, is labelled with the step). Only entry 0 is read, never a
second entry, and neither the record key nor the envelope's set key is checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.functions import (
    birth_year,
    decode_base64_strict,
    json_object,
    utf8_text,
)
from riskstream.operators.plan import parse_once
from riskstream.schemas import CHANGE_ENVELOPE, CUSTOMER_DOCUMENT, PROFILE_FIELDS, SET_ENTRY


def _first_entry() -> Column:
    """Entry 0 of the envelope in `_env`; later entries aren't parsed."""
    return json_object(F.get("_env.zSetEntries", F.lit(0)), SET_ENTRY)


def envelope_steps(records: DataFrame) -> DataFrame:
    """Adds the envelope `_env`, the bytes in its first entry `_doc_bytes`, and the document `_doc` that they hold."""
    decoded = records.withColumn("_env", json_object(utf8_text("value"), CHANGE_ENVELOPE))
    decoded = decoded.withColumn("_element", _first_entry().getField("element"))
    decoded = decoded.withColumn("_doc_bytes", decode_base64_strict(F.col("_element")))
    return decoded.withColumn("_doc", json_object(utf8_text(F.col("_doc_bytes")), CUSTOMER_DOCUMENT))


def set_key_text(envelope_key: Column) -> Column:
    """The envelope's store key decoded from base64 to text; null if missing or invalid."""
    return utf8_text(decode_base64_strict(envelope_key))


def decode_change_envelopes(records: DataFrame) -> DataFrame:
    """Flat envelope columns for every change record whose value is a JSON object."""
    env = records.withColumn("_env", json_object(utf8_text("value"), CHANGE_ENVELOPE)).withColumn("_first", _first_entry())
    entries = F.col("_env.zSetEntries")
    flat = parse_once(env.select(
        F.col("_env").isNotNull().alias("_is_envelope"),
        "partition",
        "offset",
        F.col("_env.key").alias("envelope_key"),
        set_key_text(F.col("_env.key")).alias("set_key"),
        F.col("_env.existType").alias("exist_type"),
        F.col("_env.Ch").alias("ch"),
        F.col("_env.Incr").alias("incr"),
        F.when(entries.isNotNull(), F.size(entries)).alias("entry_count"),
        F.col("_first.element").alias("first_element"),
        F.col("_first.Score").alias("first_score"),
    ))
    return flat.where(F.col("_is_envelope")).drop("_is_envelope")


def changed_members(records: DataFrame) -> DataFrame:
    """The set member that each change record writes: its place and time, `set_key`, `member` and `score`.

    A member is any text, not just a customer document. Records without a set key, a score or a first
    entry in valid base64 write none.
    """
    first = records.withColumn("_env", json_object(utf8_text("value"), CHANGE_ENVELOPE)).withColumn("_first", _first_entry())
    members = parse_once(first.select(
        "timestamp",
        "partition",
        "offset",
        set_key_text(F.col("_env.key")).alias("set_key"),
        utf8_text(decode_base64_strict(F.col("_first.element"))).alias("member"),
        F.col("_first.Score").alias("score"),
    ))
    return members.where("set_key is not null and member is not null and score is not null")


def rolled_snapshot(snapshot: DataFrame, members: DataFrame) -> DataFrame:
    """A snapshot with changed members put in: every member of either once, with the score of its last change, if any."""
    never = [F.lit(None).cast(t).alias(x) for x, t in (("timestamp", "timestamp"), ("partition", "int"), ("offset", "long"))]
    rows = members.unionByName(snapshot.select("set_key", "member", "score", *never))
    last = F.max_by("score", F.struct(F.col("timestamp").isNotNull(), "timestamp", "partition", "offset"))
    return rows.groupBy("set_key", "member").agg(last.alias("score"))


def decode_customer_profiles(records: DataFrame) -> DataFrame:
    """The customer document of each change record whose first entry decodes to a JSON object.

    Keeps the record's partition, offset and timestamp, the envelope's set key
    and the four document fields exactly as written (null when missing).
    There is no filter on null fields.
    """
    decoded = envelope_steps(records)
    flat = parse_once(
        decoded.select(
            "partition",
            "offset",
            "timestamp",
            set_key_text(F.col("_env.key")).alias("set_key"),
            *[F.col(f"_doc.{name}").alias(name) for name in PROFILE_FIELDS],
            F.col("_doc").isNotNull().alias("_is_document"),
        )
    )
    return flat.where(F.col("_is_document")).drop("_is_document")


def complete_profiles(profiles: DataFrame) -> DataFrame:
    """Decoded documents carrying both an email and a birthday; empty strings pass."""
    return profiles.where(F.col("email").isNotNull() & F.col("birthDay").isNotNull()).select(
        *PROFILE_FIELDS
    )


def customer_birth_years(records: DataFrame) -> DataFrame:
    """(email, birthYear) for every change record holding a complete customer document.

    One row per kept record, repeats included; email exactly as written and
    birthYear the birthday's text before its first hyphen.
    """
    complete = complete_profiles(decode_customer_profiles(records))
    return complete.select("email", birth_year(F.col("birthDay")).alias("birthYear"))


def snapshot_customer_profiles(snapshot: DataFrame) -> DataFrame:
    """Customer documents held in the sorted-set snapshot under set key `Customer`.

    Members that are not JSON objects give no row. `member` is kept so callers
    can break ties between several documents of one email.
    """
    members = snapshot.where(F.col("set_key") == "Customer")
    docs = parse_once(members.select("score", "member", json_object(F.col("member"), CUSTOMER_DOCUMENT).alias("_doc")))
    docs = docs.where(F.col("_doc").isNotNull())
    return docs.select(
        F.col("_doc.email").alias("email"),
        F.col("_doc.customerName").alias("customerName"),
        F.col("_doc.phone").alias("phone"),
        F.col("_doc.birthDay").alias("birthDay"),
        birth_year(F.col("_doc.birthDay")).alias("birthYear"),
        F.col("score"),
        F.col("member"),
    )


def birth_year_profile_counts(birth_years: DataFrame) -> DataFrame:
    """Profile rows and distinct emails per birth year.

    Spark plans the single distinct count in two shuffles, first on
    (birthYear, email) and then on birthYear, so a birth year holding most rows
    is still spread over many tasks before its final merge.
    """
    return birth_years.groupBy("birthYear").agg(
        F.count(F.lit(1)).alias("profile_rows"),
        F.count_distinct("email").alias("emails"),
    )
