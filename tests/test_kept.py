"""Tables kept up to date over several deliveries: against their reference SQL, and one delivery against many."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskstream.kept_tables import KeptTable
from riskstream.operators import aggregates, identity, risk
from riskstream.operators.profiles import changed_members, decode_customer_profiles, rolled_snapshot
from riskstream.plans import decoding, kept, profiles, reports
from riskstream.sources import read_topic, stream_topic
from riskstream.streaming.sinks import drain
from tests.conftest import assert_same_rows

CASES = [
    ("latest_risk_per_customer", kept.latest_risk_per_customer, reports.LATEST_RISK_PER_CUSTOMER_SQL),
    ("latest_risk_per_customer_stream", kept.latest_risk_per_customer_stream, kept.LATEST_RISK_PER_CUSTOMER_STREAM_SQL),
    ("current_customer_profiles", kept.current_customer_profiles, profiles.CURRENT_CUSTOMER_PROFILES_SQL),
    ("profile_history", kept.profile_history, profiles.PROFILE_HISTORY_SQL),
    ("refresh_daily_risk_summary", kept.refresh_daily_risk_summary, kept.REFRESH_DAILY_RISK_SUMMARY_SQL),
    ("next_profile_snapshot", kept.next_profile_snapshot, kept.NEXT_PROFILE_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_kept_table_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), sql, sf_mid)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def deliveries(records, path: str, n: int):
    """Write records to a topic folder in n parts that have nothing to do with their order, and stop after each."""
    for k in range(n):
        records.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(n)) == k).coalesce(1).write.mode("append").parquet(path)
        yield stream_topic(records.sparkSession, path)


def test_latest_scores_equal_the_batch_result_after_every_delivery(spark, sf_small, tmp_path):
    table = kept.latest_scores_table(spark, str(tmp_path / "table"))
    topic = str(tmp_path / "topic")
    for stream in deliveries(read_topic(spark, sf_small, "risk_topic"), topic, 3):
        drain(kept.start_latest_scores(stream, table, str(tmp_path / "checkpoint"), available_now=True))
        assert rows(kept.latest_scores(table)) == rows(aggregates.latest_per_customer(risk.parse_risk_events(spark.read.parquet(topic))))


def test_history_and_profiles_of_shuffled_deliveries_equal_those_of_one(spark, sf_small, tmp_path):
    changes = read_topic(spark, sf_small, "change_topic")
    history = kept.profile_records_table(spark, str(tmp_path / "history"))
    current = kept.current_profiles_table(spark, str(tmp_path / "current"))
    for stream in deliveries(changes, str(tmp_path / "topic"), 3):
        drain(kept.start_profile_history(stream, history, str(tmp_path / "one"), available_now=True))
        drain(kept.start_current_profiles(stream, current, str(tmp_path / "two"), available_now=True))
    documents = decode_customer_profiles(changes)
    assert rows(kept.profile_versions(history)) == rows(identity.profile_history(documents))
    winners = identity.current_profiles(identity.change_profile_documents(documents))
    assert rows(current.read().select("email", "phone", "updated_at")) == rows(winners.select("email", "phone", "updated_at"))


def test_a_refresh_leaves_other_days_and_a_second_one_changes_nothing(spark, sf_small, tmp_path):
    events = KeptTable(spark, str(tmp_path / "events"), kept.DAY_EVENTS, "day")
    summary = KeptTable(spark, str(tmp_path / "summary"), kept.DAY_SUMMARY, "day")

    def files() -> dict:
        found = {}
        for r in summary.read().select("day", F.input_file_name().alias("file")).collect():
            found[r.day] = r.file
        return found

    first, following = (read_topic(spark, sf_small, x) for x in kept.DELIVERIES)
    kept.refresh_days(events, summary, first)
    before = files()
    touched = {r.day for r in kept.refresh_days(events, summary, following).collect()}
    after = files()
    assert touched and {x for x in before if after[x] == before[x]} == set(before) - touched != set()
    whole = aggregates.daily_summary(aggregates.distinct_events(risk.parse_risk_events(first.unionByName(following))))
    columns = ["day", "events", "customers", F.round("mean_score", 9)]
    assert rows(summary.read().select(*columns)) == rows(whole.select(*columns))
    assert kept.refresh_days(events, summary, following).count() == 0 and files() == after


def test_rolling_the_same_changes_in_again_alters_nothing(spark, sf_small):
    members = changed_members(decoding.change_records(spark, sf_small))
    once = rolled_snapshot(decoding.snapshot(spark, sf_small), members)
    assert rows(rolled_snapshot(once, members)) == rows(once)


def test_an_unfinished_write_isnt_read_and_superseded_ones_go(spark, tmp_path):
    table = KeptTable(spark, str(tmp_path / "t"), "part int, x string", "part")
    assert table.read().count() == 0
    for k in range(5):
        table.replace(spark.createDataFrame([(1, f"a{k}"), (2, "b")] if k else [(3, "c")], "part int, x string"))
    spark.createDataFrame([(1, "half")], "part int, x string").write.partitionBy("part").parquet(str(tmp_path / "t" / "write=6"))
    os.remove(tmp_path / "t" / "write=6" / "_SUCCESS")  # made by this test, as if a job had ended in the middle
    assert rows(table.read()) == Counter([(1, "a4"), (2, "b"), (3, "c")])
    assert rows(table.read([2, 9])) == Counter([(2, "b")])
    table.replace(spark.createDataFrame([(1, "z")], "part int, x string"))
    assert rows(KeptTable(spark, str(tmp_path / "t"), "part int, x string", "part").read()) == Counter([(1, "z"), (2, "b"), (3, "c")])
    left = {x for x in os.listdir(tmp_path / "t") if x.startswith("write=")}
    assert "write=1" in left and "write=2" not in left
