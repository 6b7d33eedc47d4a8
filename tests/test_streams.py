"""Streaming jobs against their reference SQL, and published JSON against the pairing."""

from __future__ import annotations

import base64
import json
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from riskstream.plans import live, reports, streams
from riskstream.schemas import TOPIC_RECORD
from riskstream.sources import read_topic, stream_topic_files
from riskstream.streaming import operators as stream_ops
from riskstream.streaming.runner import run_stream
from tests.conftest import assert_same_rows, duckdb_rows, normalize

CASES = [
    ("ingest_change_topic", streams.ingest_change_topic, streams.INGEST_CHANGE_TOPIC_SQL),
    ("ingest_risk_topic", streams.ingest_risk_topic, streams.INGEST_RISK_TOPIC_SQL),
    ("dedupe_risk_records", streams.dedupe_risk_records, streams.DEDUPE_RISK_RECORDS_SQL),
    ("hourly_risk_windows", streams.hourly_risk_windows, streams.HOURLY_RISK_WINDOWS_SQL),
    ("sliding_risk_windows", streams.sliding_risk_windows, streams.SLIDING_RISK_WINDOWS_SQL),
    ("customer_risk_sessions", streams.customer_risk_sessions, streams.CUSTOMER_RISK_SESSIONS_SQL),
    ("risk_jump_alerts", streams.risk_jump_alerts, streams.RISK_JUMP_ALERTS_SQL),
    ("time_bounded_risk_join", streams.time_bounded_risk_join, streams.TIME_BOUNDED_RISK_JOIN_SQL),
    ("late_risk_events", streams.late_risk_events, reports.LATE_RISK_EVENTS_SQL),
    ("risk_by_birth_year_deduped", streams.risk_by_birth_year_deduped, reports.RISK_BY_BIRTH_YEAR_DEDUPED_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), sql, sf_mid)


def _published(rows):
    out = Counter()
    for key, value in rows:
        doc = json.loads(value)
        out[(key, tuple(doc.keys()), tuple(normalize(v) for v in doc.values()))] += 1
    return out


def test_publish_matches_pairs(spark, sf_mid):
    got = _published(tuple(r) for r in streams.publish_risk_by_birth_year(spark, sf_mid).collect())
    _, pairs = duckdb_rows(live.RISK_BY_BIRTH_YEAR_SQL, sf_mid)
    expected = Counter()
    for email, birth_year, customer, score in pairs:
        doc = {"email": email, "birthYear": birth_year, "customer": customer, "score": score}
        doc = {k: v for k, v in doc.items() if v is not None}
        expected[(customer, tuple(doc.keys()), tuple(normalize(v) for v in doc.values()))] += 1
    assert got == expected


def test_republish_keeps_one_canonical_record_per_valid_record(spark, sf_mid):
    rows = streams.republish_clean_risk_events(spark, sf_mid).collect()
    keys = Counter((r.partition, r.offset) for r in rows)
    assert max(keys.values()) == 1
    events = {
        (r.partition, r.offset): r
        for r in reports.distinct_events(spark, sf_mid).collect()
        if r.customer is not None and r.score is not None and r.event_time is not None
    }
    assert set(keys) == set(events)
    for r in rows:
        doc = json.loads(r.value)
        assert list(doc) == ["customer", "score", "riskDate"]
        source = events[(r.partition, r.offset)]
        assert r.key == doc["customer"] == source.customer
        assert doc["score"] == pytest.approx(source.score)
        assert doc["riskDate"] == source.event_time.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def test_folder_by_uri_streams_the_same_rows_as_by_path(spark, sf_small, tmp_path):
    folder = tmp_path / "risk_topic.parquet"
    read_topic(spark, sf_small, "risk_topic").repartition(2).write.parquet(str(folder))
    counts = []
    for k, path in enumerate((str(folder), folder.as_uri())):
        out, state = str(tmp_path / f"out{k}"), str(tmp_path / f"state{k}")
        query = stream_topic_files(spark, path).writeStream.option("checkpointLocation", state).trigger(availableNow=True)
        query.format("parquet").start(out).awaitTermination()
        counts.append(spark.read.parquet(out).count())
    assert counts[0] == counts[1] == read_topic(spark, sf_small, "risk_topic").count() > 0


def delivered_in_parts(records, path: str, parts: int) -> None:
    """Write a topic folder with one file for each stretch of record times; odd ones also repeat the last hour of the one before."""
    seconds = F.unix_seconds("timestamp")
    first, last = records.agg(F.min(seconds), F.max(seconds)).first()
    for k in range(parts):
        low, high = (first + n * (last + 1 - first) / parts for n in (k, k + 1))
        records.where((seconds >= low - 3600 * (k % 2)) & (seconds < high)).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize(
    "operator,delay,on_time,sql",
    [
        (stream_ops.score_jump_alerts, stream_ops.ANY_EVENT_DELAY, False, streams.RISK_JUMP_ALERTS_SQL),
        (stream_ops.windowed_scores, stream_ops.DEFAULT_EVENT_DELAY, True, streams.HOURLY_RISK_WINDOWS_SQL),
        (stream_ops.activity_sessions, stream_ops.DEFAULT_EVENT_DELAY, True, streams.CUSTOMER_RISK_SESSIONS_SQL),
    ],
    ids=["alerts", "windows", "sessions"],
)
def test_event_time_results_dont_depend_on_batches(spark, sf_small, tmp_path, operator, delay, on_time, sql):
    topic = str(tmp_path / "topic")
    delivered_in_parts(read_topic(spark, sf_small, "risk_topic"), topic, 5)
    found = streams.run_to_last_window(spark, "batches", topic, operator, delay, on_time, files_per_batch=1)
    assert_same_rows(found, sql, sf_small)


def test_a_late_event_changes_the_alerts_as_if_it_had_come_in_time(spark, tmp_path):
    topic = str(tmp_path / "topic")
    # made-up events: the third one belongs between the others
    for offset, (hour, score) in enumerate([(1, 10), (3, 30), (2, 60)]):
        value = json.dumps({"customer": "c", "score": score, "riskDate": f"2026-02-01T0{hour}:00:00Z"}).encode()
        row = (None, value, "t", 0, offset, datetime(2026, 2, 1, 4, tzinfo=timezone.utc), 0)
        spark.createDataFrame([row], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(topic)
    found = streams.run_to_last_window(spark, "late", topic, stream_ops.score_jump_alerts, "1 day", on_time=False, files_per_batch=1)
    assert sorted((r.offset, r.previous_score, r.change) for r in found.collect()) == [(1, 60.0, -30.0), (2, 10.0, 50.0)]


def test_alerts_of_customers_that_share_a_state_dont_mix_and_ignore_repeats(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_ops, "CUSTOMER_GROUPS", 1)
    topic = str(tmp_path / "topic")
    # made-up events; the second and the fourth are delivered again later
    events = [("a", 1, 10), ("b", 1, 50), ("a", 2, 12), ("b", 2, 90), ("a", 3, 40), ("b", 3, 91)]
    for offset in (0, 1, 2, 1, 3, 4, 3, 5):
        customer, hour, score = events[offset]
        value = json.dumps({"customer": customer, "score": score, "riskDate": f"2026-02-01T0{hour}:00:00Z"}).encode()
        row = (None, value, "t", 0, offset, datetime(2026, 2, 1, 4, tzinfo=timezone.utc), 0)
        spark.createDataFrame([row], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(topic)
    found = streams.run_to_last_window(
        spark, "shared", topic, stream_ops.score_jump_alerts, "30 minutes", on_time=False, files_per_batch=2, distinct=False
    )
    assert sorted((r.offset, r.customer, r.previous_score, r.change) for r in found.collect()) == [(3, "b", 50.0, 40.0), (4, "a", 12.0, 28.0)]


def test_a_profile_two_days_late_keeps_its_pairs(spark, tmp_path):
    document = json.dumps({"email": "c", "birthDay": "1980-01-01"}).encode()  # made-up profile
    envelope = json.dumps({"key": "Qw==", "zSetEntries": [{"element": base64.b64encode(document).decode(), "Score": 0}]}).encode()
    event = json.dumps({"customer": "c", "score": 1}).encode()
    days = {"changes": [(10, envelope), (10, b"{}"), (8, envelope)], "events": [(9, event), (10, b"{}"), (11, event)]}
    for name, records in days.items():
        for offset, (day, value) in enumerate(records):
            row = (None, value, "t", 0, offset, datetime(2026, 2, day, tzinfo=timezone.utc), 0)
            spark.createDataFrame([row], TOPIC_RECORD).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
    changes, events = (stream_topic_files(spark, str(tmp_path / name), 1) for name in days)
    found = run_stream(spark, "late_profiles", streams.time_bounded_risk_join_stream(changes, events)).collect()
    assert sorted((r.profile_time.day, r.risk_time.day) for r in found) == [(8, 9), (8, 11), (10, 11)]
