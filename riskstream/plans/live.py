"""The live jobs: risk scores, customer birth years and their pairing, run as streams.

Each plan reads the captured topics under `base_dir` as file streams from their
first record, runs the decoding (and join) as a Structured Streaming query with
an `availableNow` trigger into a folder sink under the session's checkpoint
directory, and returns what the sink committed. Against Kafka the same operator
functions run on `riskstream.sources.stream_kafka_topic` streams instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskstream.kept_tables import KeptTable
from riskstream.operators import joins, profiles, risk
from riskstream.operators.aggregates import hot_customers
from riskstream.plans.sql_fragments import BOTH_DELIVERIES_CTE, CHANGE_DOCS_CTE, PAIRS_CTE, RISK_EVENTS_CTE, with_ctes
from riskstream.sources import captures, read_topic, stream_topic, stream_topic_files, table_path
from riskstream.storage import run_folder
from riskstream.streaming import relations
from riskstream.streaming.operators import keyed_pairs
from riskstream.streaming.runner import RunFolders, run_stream
from riskstream.streaming.sinks import drain, start_console_sink, start_topic_sink

CHANGE_TOPIC = "change_topic"
RISK_TOPIC = "risk_topic"
SNAPSHOT = "profile_snapshot"

#: The risk topic's captures, each the next delivery.
DELIVERIES = [RISK_TOPIC, "risk_topic_next"]

COORDINATES = ["partition", "offset"]

#: Over how many keys the join state of a dominant customer is spread.
SPREAD = 16

COMPLETE_RECORDS = "SELECT email, birthDay FROM CustomerRecords WHERE email IS NOT NULL AND birthDay IS NOT NULL"


def risk_topic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_topic_files(spark, table_path(base_dir, RISK_TOPIC))


def change_topic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_topic_files(spark, table_path(base_dir, CHANGE_TOPIC))


def risk_scores_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming plan: customer and score of every risk record."""
    return risk.risk_scores(risk_topic_stream(spark, base_dir))


def customer_birth_years_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming plan: (email, birthYear) of every complete customer document."""
    return profiles.customer_birth_years(change_topic_stream(spark, base_dir))


def risk_by_birth_year_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming plan: stream-stream inner join of birth years and scores, no time bound."""
    return joins.pair_birth_years_with_scores(
        customer_birth_years_stream(spark, base_dir),
        risk_scores_stream(spark, base_dir),
    )


def risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live feed of risk scores, one row per risk record."""
    return run_stream(spark, "risk_scores", risk_scores_stream(spark, base_dir))


def customer_birth_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live feed of customer birth years from the profile change feed."""
    return run_stream(spark, "customer_birth_years", customer_birth_years_stream(spark, base_dir))


def risk_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: each risk score paired with the birth year of every matching profile."""
    return run_stream(spark, "risk_by_birth_year", risk_by_birth_year_stream(spark, base_dir))


def start_live_pairing(
    spark: SparkSession, change_topic: str, risk_topic: str, output_topic: str, checkpoint: str, brokers: str | None = None,
    fail_on_data_loss: bool = True, hot: Sequence[str] = (), spread: int = SPREAD, available_now: bool = False,
) -> StreamingQuery:
    """Publish the pairing of two topics to a third one, and go on as records arrive.

    Both topics are read from their earliest record. Without `brokers`, topics are paths with
    records. A job that starts again on its checkpoint publishes what is new, also pairs with
    profiles read long before. `hot` customers have their state spread over many tasks; it must name the same ones on every start.
    """
    changes, events = (stream_topic(spark, x, brokers, fail_on_data_loss) for x in (change_topic, risk_topic))
    pairs = joins.pair_birth_years_with_scores(profiles.customer_birth_years(changes), risk.risk_scores(events, *COORDINATES), hot, spread)
    return start_topic_sink(keyed_pairs(pairs), output_topic, checkpoint, brokers, available_now)


def hot_names(records: DataFrame) -> list[str]:
    """Customers with at least one percent of the risk records, so a hundred at most."""
    return [r.customer for r in hot_customers(risk.risk_scores(records)).collect()]


def live_risk_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live pairing over both deliveries of the risk topic, the second one after a restart: all records that it publishes."""
    folders = RunFolders.fresh(spark, "live_risk_by_birth_year")
    hot = hot_names(read_topic(spark, base_dir, RISK_TOPIC))
    for k in range(len(DELIVERIES)):
        topics = captures(base_dir, CHANGE_TOPIC), captures(base_dir, *DELIVERIES[: k + 1])
        drain(start_live_pairing(spark, *topics, folders.output, folders.checkpoint, hot=hot, available_now=True))
    return spark.read.schema("key string, value string").parquet(folders.output)


def hot_key_salted_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pairing with the state of dominant customers spread over many tasks; its rows are those of `risk_by_birth_year`."""
    scores = risk.risk_scores(risk_topic_stream(spark, base_dir), *COORDINATES)
    hot = hot_names(read_topic(spark, base_dir, RISK_TOPIC))
    pairs = joins.pair_birth_years_with_scores(customer_birth_years_stream(spark, base_dir), scores, hot, SPREAD)
    return run_stream(spark, "hot_key_salted_join", pairs)


def sql_over_decoded_streams(spark: SparkSession, base_dir: str, statement: str = COMPLETE_RECORDS) -> DataFrame:
    """What a SQL statement on the decoded streams gives, run as a stream over the captured topics."""
    relations.offer_relations(change_topic_stream(spark, base_dir), risk_topic_stream(spark, base_dir))
    return run_stream(spark, "sql_over_decoded_streams", relations.stream_of(spark, statement))


def console_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Print the customer and score of new risk events, for both deliveries of the topic; returns all rows handed to the console."""
    folder = run_folder(spark, "console_risk_scores")
    shown = KeptTable(spark, f"{folder}/shown", "batch int, customer string, score float", "batch")
    for k in range(len(DELIVERIES)):
        scores = risk.risk_scores(stream_topic(spark, captures(base_dir, *DELIVERIES[: k + 1])))
        drain(start_console_sink(scores, shown, f"{folder}/checkpoint", available_now=True))
    return shown.read().drop("batch")


# Reference SQL (DuckDB, over views named after the tables) for the results above.
RISK_SCORES_SQL = with_ctes(RISK_EVENTS_CTE) + "SELECT customer, score FROM risk_events"

CUSTOMER_BIRTH_YEARS_SQL = with_ctes(CHANGE_DOCS_CTE) + "SELECT email, birthYear FROM birth_years"

RISK_BY_BIRTH_YEAR_SQL = (
    with_ctes(CHANGE_DOCS_CTE, RISK_EVENTS_CTE, PAIRS_CTE)
    + "SELECT email, birthYear, customer, score FROM pairs"
)

LIVE_RISK_BY_BIRTH_YEAR_SQL = with_ctes(BOTH_DELIVERIES_CTE, CHANGE_DOCS_CTE, RISK_EVENTS_CTE, PAIRS_CTE) + "SELECT email, birthYear, customer, score FROM pairs"

CONSOLE_RISK_SCORES_SQL = with_ctes(BOTH_DELIVERIES_CTE, RISK_EVENTS_CTE) + "SELECT customer, score FROM risk_events"

SQL_OVER_DECODED_STREAMS_SQL = with_ctes(CHANGE_DOCS_CTE) + "SELECT email, birthDay FROM profiles WHERE email IS NOT NULL AND birthDay IS NOT NULL"
