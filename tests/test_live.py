"""The live jobs: a second delivery while they run and after a restart, dominant customers, SQL and the console."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskstream.kept_tables import KeptTable
from riskstream.operators import risk
from riskstream.plans import live
from riskstream.schemas import TOPIC_RECORD
from riskstream.sources import read_topic, stream_topic
from riskstream.streaming import relations
from riskstream.streaming.sinks import drain, start_console_sink
from tests.conftest import assert_same_rows, duckdb_rows, normalize

CASES = [
    ("hot_key_salted_join", live.hot_key_salted_join, live.RISK_BY_BIRTH_YEAR_SQL),
    ("sql_over_decoded_streams", live.sql_over_decoded_streams, live.SQL_OVER_DECODED_STREAMS_SQL),
    ("console_risk_scores", live.console_risk_scores, live.CONSOLE_RISK_SCORES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_live_job_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), sql, sf_mid)


def published(rows) -> Counter:
    pairs = [(r.key, json.loads(r.value)) for r in rows]
    return Counter((key, *(normalize(pair.get(x)) for x in ("email", "birthYear", "customer", "score"))) for key, pair in pairs)


def due(folder: str) -> Counter:
    return Counter((row[2], *map(normalize, row)) for row in duckdb_rows(live.LIVE_RISK_BY_BIRTH_YEAR_SQL, folder)[1])


def test_live_pairing_publishes_the_pairs_of_both_deliveries_once(spark, sf_mid):
    assert published(live.live_risk_by_birth_year(spark, sf_mid).collect()) == due(sf_mid)


def test_a_running_job_takes_further_deliveries_and_a_restart_repeats_nothing(spark, sf_small, tmp_path):
    changes, events, output, checkpoint = (str(tmp_path / x) for x in ("changes", "events", "output", "checkpoint"))
    first, following = (read_topic(spark, sf_small, x) for x in live.DELIVERIES)
    profiles = read_topic(spark, sf_small, "change_topic")
    profiles.where("offset % 2 = 0").write.parquet(changes)
    first.write.parquet(events)
    query = live.start_live_pairing(spark, changes, events, output, checkpoint, hot=["kiosk.demo@example.com"], spread=3)
    query.processAllAvailable()
    following.where("offset % 2 = 0").write.mode("append").parquet(events)
    query.processAllAvailable()
    query.stop()
    profiles.where("offset % 2 != 0").write.mode("append").parquet(changes)
    following.where("offset % 2 != 0").write.mode("append").parquet(events)
    for _ in range(2):
        drain(live.start_live_pairing(spark, changes, events, output, checkpoint, hot=["kiosk.demo@example.com"], spread=3, available_now=True))
        assert published(spark.read.parquet(output).collect()) == due(sf_small)


def test_no_task_holds_the_state_of_a_whole_dominant_customer(spark, sf_small, tmp_path):
    paths = [f"{sf_small}/{{{x}}}.parquet" for x in ("change_topic", "risk_topic")]
    hot = live.hot_names(read_topic(spark, sf_small, "risk_topic"))
    assert "kiosk.demo@example.com" in hot
    drain(live.start_live_pairing(spark, *paths, str(tmp_path / "out"), str(tmp_path / "state"), hot=hot, available_now=True))
    state = spark.read.format("statestore").option("joinSide", "right").load(str(tmp_path / "state"))
    held = state.where(F.col("value.customer") == "kiosk.demo@example.com").groupBy("partition_id").count().collect()
    assert len(held) > 1 and max(r["count"] for r in held) < 0.7 * sum(r["count"] for r in held)


def test_statements_run_as_streams_on_both_relations(spark, sf_small):
    found = live.sql_over_decoded_streams(spark, sf_small, "SELECT upper(customer) AS c, score FROM CustomerRisk WHERE score > 50")
    events = risk.risk_scores(read_topic(spark, sf_small, "risk_topic")).where("score > 50").select(F.upper("customer").alias("c"), "score")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, events.collect()))
    with pytest.raises(ValueError):
        relations.stream_of(spark, "SELECT 1 AS one")


def test_the_console_shows_each_batch_once(spark, tmp_path, capsys):
    topic, shown = str(tmp_path / "topic"), KeptTable(spark, str(tmp_path / "shown"), "batch int, customer string, score float", "batch")
    for k, customer in enumerate(("ann@example.com", "bob@example.com")):  # made-up events
        value = json.dumps({"customer": customer, "score": k}).encode()
        rows = [(None, value, "t", 0, k, None, 0)]
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(topic)
        drain(start_console_sink(risk.risk_scores(stream_topic(spark, topic)), shown, str(tmp_path / "state"), available_now=True))
        printed = capsys.readouterr().out
        assert printed.count("@example.com") == 1 and customer in printed and "customer|score|" in printed
    assert shown.read().count() == 2
