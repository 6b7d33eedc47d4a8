"""Risk-event decoding: topic records to customers, scores and event times.

All functions are `DataFrame -> DataFrame` over topic records and run unchanged
on batch tables and on streams. Each value is parsed once into a struct whose
fields are then projected, so the JSON parser runs once per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.functions import as_text, iso_instant, json_object, utf8_text
from riskstream.operators.plan import parse_once
from riskstream.schemas import RISK_EVENT


def records_as_text(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text; broker columns dropped. One row per record."""
    return records.select(as_text("key").alias("key"), as_text("value").alias("value"))


def _decoded(records: DataFrame) -> DataFrame:
    return records.withColumn("_event", json_object(utf8_text("value"), RISK_EVENT))


def risk_scores(records: DataFrame, *coordinates: str) -> DataFrame:
    """Customer and score of every risk record, after any record columns named; nothing is dropped.

    A null value or one that is not a JSON object gives a row of nulls; a quoted
    or missing score gives a null score while the customer survives.
    """
    return parse_once(
        _decoded(records).select(
            *coordinates,
            F.col("_event.customer").alias("customer"),
            F.col("_event.score").alias("score"),
        )
    )


def parse_risk_events(records: DataFrame) -> DataFrame:
    """Every risk record with its coordinates, decoded fields and parsed event time.

    `event_time` is `riskDate` read as an ISO-8601 instant with a zone, in UTC;
    any other text gives null. `record_time` is the record's create time.
    """
    return parse_once(_decoded(records).select(
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("record_time"),
        as_text("key").alias("key_text"),
        F.col("_event.customer").alias("customer"),
        F.col("_event.score").alias("score"),
        F.col("_event.riskDate").alias("riskDate"),
        iso_instant(F.col("_event.riskDate")).alias("event_time"),
    ))


def key_value_mismatch(records: DataFrame) -> DataFrame:
    """Records whose key text differs from the customer written in the value (exact)."""
    events = parse_risk_events(records)
    return events.where(
        F.col("key_text").isNotNull()
        & F.col("customer").isNotNull()
        & (F.col("key_text") != F.col("customer"))
    ).select("partition", "offset", "key_text", "customer")


def dedupe_risk_events(records: DataFrame) -> DataFrame:
    """One row per distinct decoded event (customer, score, riskDate; null equals null).

    Keeps the coordinates of the first record carrying it (least record time,
    then partition, then offset) and counts the distinct records carrying it.
    The grouping is a hash aggregate with map-side partial aggregation, so a
    heavily repeated event never gathers its rows in one task.
    """
    events = parse_risk_events(records).where(
        F.col("customer").isNotNull()
        | F.col("score").isNotNull()
        | F.col("riskDate").isNotNull()
    )
    per_record = events.dropDuplicates(["partition", "offset"]).select(
        "customer",
        "score",
        "riskDate",
        F.struct("record_time", "partition", "offset").alias("_first"),
    )
    return (
        per_record.groupBy("customer", "score", "riskDate")
        .agg(F.min("_first").alias("_first"), F.count(F.lit(1)).alias("records"))
        .select(
            "customer",
            "score",
            "riskDate",
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            "records",
        )
    )
