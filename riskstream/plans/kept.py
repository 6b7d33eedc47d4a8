"""Jobs that keep a result as a table and bring it up to date as deliveries arrive.

Each job can be started again on the same table and checkpoint, with more records, in batches of
any size and sequence, and gives the table that one run over all records gives. The named jobs
at the end run it over the captured topics, one delivery after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskstream.functions import birth_year, utc_date
from riskstream.kept_tables import KeptTable, bucket, keep_newest
from riskstream.operators import aggregates, identity, profiles, risk
from riskstream.plans import decoding
from riskstream.plans.live import CHANGE_TOPIC, DELIVERIES
from riskstream.plans.sql_fragments import BOTH_DELIVERIES_CTE, CHANGE_DOCS_CTE, RISK_EVENTS_CTE, with_ctes
from riskstream.sources import captures, read_topic, stream_topic
from riskstream.storage import run_folder
from riskstream.streaming.sinks import drain, start_batch_job

#: Parts of tables that are dealt out by key. A batch rewrites those that it touches; more parts suit larger tables.
BUCKETS = 16

LATEST_SCORES = "bucket int, customer string, score float, event_time timestamp, record_time timestamp, partition int, offset bigint"
LATEST_ORDER = ["event_time", "record_time", "partition", "offset", "score"]

CURRENT_PROFILES = (
    "bucket int, email string, customerName string, phone string, birthDay string, source string, updated_at timestamp, "
    "_order struct<source_rank: int, updated_at: timestamp, partition: int, offset: bigint, member: string>"
)

PROFILE_RECORDS = (
    "bucket int, partition int, offset bigint, timestamp timestamp, email string, customerName string, phone string, birthDay string, "
    "starts boolean, valid_to timestamp"
)

DAY_EVENTS = "day date, partition int, offset bigint, customer string, score float"
DAY_SUMMARY = "day date, added_events bigint, events bigint, customers bigint, mean_score double"


def latest_scores_table(spark: SparkSession, path: str) -> KeptTable:
    """Each customer's latest scored event."""
    return KeptTable(spark, path, LATEST_SCORES, "bucket")


def start_latest_scores(records: DataFrame, table: KeptTable, checkpoint: str, buckets: int = BUCKETS, available_now: bool = False) -> StreamingQuery:
    """Keep a table of latest scores up to date with a stream of risk records; late events never replace newer ones."""
    events = risk.parse_risk_events(records).where("customer is not null and score is not null and event_time is not null")
    rows = events.withColumn("bucket", bucket(["customer"], buckets)).select(*table.schema.names)
    return start_batch_job(rows, lambda batch, _: keep_newest(table, batch, ["bucket", "customer"], LATEST_ORDER), checkpoint, available_now)


def latest_scores(table: KeptTable) -> DataFrame:
    """The rows of a table of latest scores, without what only its upkeep needs."""
    return table.read().select("customer", "score", "event_time", "partition", "offset")


def current_profiles_table(spark: SparkSession, path: str) -> KeptTable:
    """Each email's current profile."""
    return KeptTable(spark, path, CURRENT_PROFILES, "bucket")


def merge_profiles(table: KeptTable, documents: DataFrame, buckets: int = BUCKETS) -> None:
    """Put documents, as `profile_documents` orders them, into a table of current profiles."""
    rows = documents.withColumn("bucket", bucket(["email"], buckets)).select(*table.schema.names)
    keep_newest(table, rows, ["bucket", "email"], ["_order"])


def start_current_profiles(records: DataFrame, table: KeptTable, checkpoint: str, buckets: int = BUCKETS, available_now: bool = False) -> StreamingQuery:
    """Keep a table of current profiles up to date with a stream of change records."""
    documents = identity.change_profile_documents(profiles.decode_customer_profiles(records))
    return start_batch_job(documents, lambda batch, _: merge_profiles(table, batch, buckets), checkpoint, available_now)


def profile_records_table(spark: SparkSession, path: str) -> KeptTable:
    """All profile records, marked where they start a version of an email's profile."""
    return KeptTable(spark, path, PROFILE_RECORDS, "bucket")


def start_profile_history(records: DataFrame, table: KeptTable, checkpoint: str, buckets: int = BUCKETS, available_now: bool = False) -> StreamingQuery:
    """Add a stream of change records to a table of profile records, and close the versions that they end.

    A late record may start a version between two others, or turn a repetition into a version.
    """
    columns = [x for x in table.schema.names if x not in ("starts", "valid_to")]

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return identity.dated_records(stored.select(*columns).unionByName(new.select(*columns)).dropDuplicates(["bucket", "partition", "offset"]))

    documents = profiles.decode_customer_profiles(records).where("email is not null")
    rows = documents.withColumn("bucket", bucket(["email"], buckets)).select(*columns)
    return start_batch_job(rows, lambda batch, _: table.update(batch, merge), checkpoint, available_now)


def profile_versions(table: KeptTable) -> DataFrame:
    """Every version of each email's profile in a table of profile records, with validity intervals."""
    versions = table.read().where("starts").withColumnRenamed("timestamp", "valid_from").withColumn("is_current", F.col("valid_to").isNull())
    return versions.select("partition", "offset", "email", *identity.PROFILE_VALUES, "valid_from", "valid_to", "is_current")


def refresh_days(events: KeptTable, summary: KeptTable, delivery: DataFrame) -> DataFrame:
    """Add a delivery of risk records to the stored events, and replace the summaries of the days that it adds events to.

    Returns those summaries. Records that are stored already add nothing; copies of a record are
    equal, so they are looked for on its own day only. Days without new events keep their files.
    """
    decoded = aggregates.distinct_events(risk.parse_risk_events(delivery)).where("event_time is not null")
    new = decoded.withColumn("day", utc_date(F.col("event_time"))).select(*events.schema.names).persist()
    days = [x.day for x in new.select("day").distinct().collect()]
    added = new.join(events.read(days), ["day", "partition", "offset"], "left_anti").select(*events.schema.names).persist()
    days = [x.day for x in added.select("day").distinct().collect()]
    if days:
        both = events.read(days).withColumn("new", F.lit(0)).unionByName(added.withColumn("new", F.lit(1)))
        score = F.avg(F.col("score").cast("double")).alias("mean_score")
        totals = F.sum("new").alias("added_events"), F.count("*").alias("events"), F.count_distinct("customer").alias("customers"), score
        summary.replace(both.groupBy("day").agg(*totals))  # before the events: a refresh that ends in between starts over
        events.replace(both)
    added.unpersist()
    new.unpersist()
    return summary.read(days)


def latest_risk_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's latest risk score, kept up to date as events stream in, late events included."""
    return _latest_after(spark, base_dir, DELIVERIES[:1])


def latest_risk_per_customer_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of latest scores after two deliveries of the risk topic, each compared with a computation over all records so far."""
    return _latest_after(spark, base_dir, DELIVERIES)


def _latest_after(spark: SparkSession, base_dir: str, deliveries: list[str]) -> DataFrame:
    folder = run_folder(spark, "latest_risk_per_customer")
    table = latest_scores_table(spark, f"{folder}/table")
    for k in range(len(deliveries)):
        records = stream_topic(spark, captures(base_dir, *deliveries[: k + 1]))
        drain(start_latest_scores(records, table, f"{folder}/checkpoint", available_now=True))
        if len(deliveries) > 1:
            expected = aggregates.latest_per_customer(risk.parse_risk_events(all_records(spark, base_dir, deliveries[: k + 1])))
            if not expected.exceptAll(latest_scores(table)).isEmpty() or expected.count() != table.read().count():
                raise RuntimeError(f"the table of latest scores differs from its records after {deliveries[k]}")
    return latest_scores(table)


def all_records(spark: SparkSession, base_dir: str, deliveries: list[str]) -> DataFrame:
    """Several deliveries of a topic as one table."""
    found = read_topic(spark, base_dir, deliveries[0])
    for name in deliveries[1:]:
        found = found.unionByName(read_topic(spark, base_dir, name))
    return found


def current_customer_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each email's current profile: a table that starts from the snapshot and takes in the change feed as it streams."""
    folder = run_folder(spark, "current_customer_profiles")
    table = current_profiles_table(spark, f"{folder}/table")
    merge_profiles(table, identity.snapshot_profile_documents(profiles.snapshot_customer_profiles(decoding.snapshot(spark, base_dir))))
    drain(start_current_profiles(stream_topic(spark, captures(base_dir, CHANGE_TOPIC)), table, f"{folder}/checkpoint", available_now=True))
    columns = "email", *identity.PROFILE_VALUES, birth_year(F.col("birthDay")).alias("birthYear"), "source", "updated_at"
    return table.read().select(*columns)


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each email's profile, from a table that closes versions as new ones arrive."""
    folder = run_folder(spark, "profile_history")
    table = profile_records_table(spark, f"{folder}/table")
    drain(start_profile_history(stream_topic(spark, captures(base_dir, CHANGE_TOPIC)), table, f"{folder}/checkpoint", available_now=True))
    return profile_versions(table)


def refresh_daily_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The days of the stored risk summary that the second delivery of the risk topic changes, as they are after it."""
    folder = run_folder(spark, "refresh_daily_risk_summary")
    events = KeptTable(spark, f"{folder}/events", DAY_EVENTS, "day")
    summary = KeptTable(spark, f"{folder}/summary", DAY_SUMMARY, "day")
    for name in DELIVERIES:
        changed = refresh_days(events, summary, read_topic(spark, base_dir, name))
    return changed


def next_profile_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot with the change feed rolled in, written as a table that later runs can start from."""
    members = profiles.changed_members(decoding.change_records(spark, base_dir))
    path = f"{run_folder(spark, 'next_profile_snapshot')}/profile_snapshot.parquet"
    rolled = profiles.rolled_snapshot(decoding.snapshot(spark, base_dir), members)
    rolled.write.parquet(path)
    return spark.read.schema(rolled.schema).parquet(path)


# Reference SQL (DuckDB, over views named after the tables) for the results above.
_BOTH_DELIVERIES = with_ctes(BOTH_DELIVERIES_CTE, RISK_EVENTS_CTE)

LATEST_RISK_PER_CUSTOMER_STREAM_SQL = _BOTH_DELIVERIES + r"""
SELECT customer, score, event_time, partition, "offset"
FROM risk_parsed WHERE customer IS NOT NULL AND score IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer ORDER BY event_time DESC, record_time DESC, partition DESC, "offset" DESC) = 1"""

REFRESH_DAILY_RISK_SUMMARY_SQL = _BOTH_DELIVERIES + r""",
old_records AS (SELECT DISTINCT partition, "offset" FROM main.risk_topic),
records AS (SELECT DISTINCT partition, "offset", customer, score, event_time FROM risk_parsed WHERE event_time IS NOT NULL)
SELECT CAST(r.event_time AS DATE) AS day, count(*) FILTER (o.partition IS NULL) AS added_events, count(*) AS events,
       count(DISTINCT customer) AS customers, avg(CAST(score AS DOUBLE)) AS mean_score
FROM records r LEFT JOIN old_records o ON r.partition = o.partition AND r."offset" = o."offset"
GROUP BY 1 HAVING count(*) FILTER (o.partition IS NULL) > 0"""

NEXT_PROFILE_SNAPSHOT_SQL = with_ctes(CHANGE_DOCS_CTE) + r""",
changed AS (
  SELECT set_key, doc AS member, CAST(json_extract(t, '$.zSetEntries[0].Score') AS DOUBLE) AS score, "timestamp", partition, "offset"
  FROM change_decoded
  WHERE set_key IS NOT NULL AND doc IS NOT NULL AND json_type(t, '$.zSetEntries[0].Score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  UNION ALL
  SELECT set_key, member, score, NULL, NULL, NULL FROM profile_snapshot
)
SELECT set_key, member, score FROM changed
QUALIFY row_number() OVER (PARTITION BY set_key, member ORDER BY "timestamp" DESC NULLS LAST, partition DESC, "offset" DESC) = 1"""
