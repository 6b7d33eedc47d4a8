"""The decoded streams as named SQL relations, and users' statements that run on them as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskstream.operators import profiles, risk
from riskstream.schemas import PROFILE_FIELDS

CUSTOMER_RECORDS, CUSTOMER_RISK = "CustomerRecords", "CustomerRisk"


def offer_relations(changes: DataFrame, events: DataFrame) -> None:
    """Name the decoded topics in their session.

    `CustomerRecords` has the customer documents of the change topic (customerName, email,
    phone, birthDay), `CustomerRisk` the events of the risk topic (customer, score, riskDate).
    """
    profiles.decode_customer_profiles(changes).select(*PROFILE_FIELDS).createOrReplaceTempView(CUSTOMER_RECORDS)
    risk.parse_risk_events(events).select("customer", "score", "riskDate").createOrReplaceTempView(CUSTOMER_RISK)


def stream_of(spark: SparkSession, statement: str) -> DataFrame:
    """The result of a SQL statement on the named relations, as a stream that goes on with them."""
    result = spark.sql(statement)
    if not result.isStreaming:
        raise ValueError(f"the statement reads neither {CUSTOMER_RECORDS} nor {CUSTOMER_RISK}")
    return result
