"""Data-quality operators: quarantine labels, offset coverage and redeliveries.

Instead of letting bad records vanish, each record is labelled with the first
decoding check it fails. Labels are plain column expressions over one decode of
the record, so labelling adds no shuffle; only the reports aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from riskstream.functions import iso_instant, json_object, utf8_text
from riskstream.operators.profiles import envelope_steps, set_key_text

# JSON value types, as Spark's variant names them, that count as numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"

# Schema that reads the risk fields as JSON values, so their types can be checked.
_RISK_VALUES = StructType().add("customer", VariantType()).add("score", VariantType()).add("riskDate", "string")


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first failing check, or 'ok'."""
    label = F.lit("ok")
    for failed, reason in reversed(checks):
        label = F.when(failed, F.lit(reason)).otherwise(label)
    return label


def label_risk_records(records: DataFrame) -> DataFrame:
    """Every risk record with its decoded fields and the first check it fails.

    Checks in order: null_value, not_json, no_customer (missing, null, not a
    string or empty), bad_score (missing, null or not a JSON number), bad_time
    (riskDate is not an ISO-8601 instant with a zone), else ok.
    """
    decoded = records.withColumn("_v", json_object(utf8_text("value"), _RISK_VALUES))
    customer_type = F.schema_of_variant(F.col("_v.customer"))
    score_type = F.schema_of_variant(F.col("_v.score"))
    customer = F.when(customer_type == "STRING", F.col("_v.customer").cast("string"))
    score = F.when(
        score_type.rlike(_NUMBER_TYPES), F.try_variant_get(F.col("_v.score"), "$", "float")
    )
    decoded = decoded.select(
        "*",
        customer.alias("customer"),
        score.alias("score"),
        F.col("_v.riskDate").alias("riskDate"),
        iso_instant(F.col("_v.riskDate")).alias("event_time"),
    )
    reason = _first_failure(
        [
            (F.col("value").isNull(), "null_value"),
            (F.col("_v").isNull(), "not_json"),
            (F.coalesce(F.col("customer") == "", F.lit(True)), "no_customer"),
            (F.col("score").isNull(), "bad_score"),
            (F.col("event_time").isNull(), "bad_time"),
        ]
    )
    return decoded.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        "customer",
        "score",
        "riskDate",
        "event_time",
        reason.alias("reason"),
    )


def label_change_records(records: DataFrame) -> DataFrame:
    """Every change record with the first decoding step it fails.

    Steps in order: null_value, bad_envelope (not a JSON object), no_entries
    (zSetEntries missing, null or empty), bad_base64 (entry 0's element null or
    not valid base64), not_document (decoded bytes not a UTF-8 JSON object),
    no_email, no_birthday, else ok. Rows labelled ok are exactly those the
    birth-year job keeps.
    """
    decoded = envelope_steps(records)
    entries = F.col("_env.zSetEntries")
    reason = _first_failure(
        [
            (F.col("value").isNull(), "null_value"),
            (F.col("_env").isNull(), "bad_envelope"),
            (F.coalesce(F.size(entries) == 0, F.lit(True)), "no_entries"),
            (F.col("_doc_bytes").isNull(), "bad_base64"),
            (F.col("_doc").isNull(), "not_document"),
            (F.col("_doc.email").isNull(), "no_email"),
            (F.col("_doc.birthDay").isNull(), "no_birthday"),
        ]
    )
    return decoded.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        reason.alias("reason"),
    )


def reason_counts(labelled: DataFrame) -> DataFrame:
    """Records and distinct (partition, offset) per topic and reason."""
    return labelled.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition", "offset").alias("distinct_records"),
    )


def offset_coverage(records: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, gaps, repeated deliveries and time range."""
    per_partition = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("min_time"),
        F.max("timestamp").alias("max_time"),
    )
    return per_partition.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "distinct_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias(
            "missing_offsets"
        ),
        "records",
        (F.col("records") - F.col("distinct_offsets")).alias("repeated_rows"),
        "min_time",
        "max_time",
    )


def redelivered(records: DataFrame) -> DataFrame:
    """(topic, partition, offset) delivered more than once, with the number of copies."""
    return (
        records.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def route_by_set_key(records: DataFrame) -> DataFrame:
    """Change records unchanged, plus `readable` and the envelope's decoded `set_key`.

    A record is readable when its value is a JSON object; then `set_key` is the
    envelope's key decoded from base64 (null when missing or invalid).
    """
    decoded = records.withColumn("_env", json_object(utf8_text("value"), StructType().add("key", "string")))
    return decoded.select(
        *records.columns,
        F.col("_env").isNotNull().alias("readable"),
        set_key_text(F.col("_env.key")).alias("set_key"),
    )


def set_key_counts(routed: DataFrame) -> DataFrame:
    """Records and distinct records per (readable, set_key) group."""
    return routed.groupBy("readable", "set_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition", "offset").alias("distinct_records"),
    )
