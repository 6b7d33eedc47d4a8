"""Operators on small literal rows: decoding edge cases, joins, labels and plan shape."""

from __future__ import annotations

import base64
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskstream.operators import joins, profiles, quality, risk
from riskstream.schemas import TOPIC_RECORD
from riskstream.sources import kafka_options
from riskstream.streaming import operators as stream_ops
from riskstream.streaming.sinks import kafka_sink_options

T0 = datetime(2026, 2, 1, 0, 0, 0)


def b64(text: str, pad: bool = True) -> str:
    encoded = base64.b64encode(text.encode("utf-8")).decode("ascii")
    return encoded if pad else encoded.rstrip("=")


def envelope(element: str | None = None, entries=None, key: str = "Customer", **extra) -> str:
    if entries is None:
        entries = [{"element": element, "Score": 0.0}]
    body = {"key": b64(key), "existType": "NONE", "Ch": False, "Incr": False, "zSetEntries": entries}
    body["zsetEntries"] = [{"element": e.get("element"), "score": 0.0} for e in entries]
    body.update(extra)
    return json.dumps(body)


def doc(**fields) -> str:
    return json.dumps(fields)


def records(spark, values, keys=None):
    keys = keys or [None] * len(values)
    rows = [
        (
            None if k is None else k.encode("utf-8"),
            None if v is None else (v if isinstance(v, bytes) else v.encode("utf-8")),
            "t",
            0,
            i,
            T0,
            0,
        )
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD)


# Made-up customer documents and envelopes, some deliberately broken, for the decoding tests.
GOOD = doc(customerName="Ann Lee", email="ann@example.com", phone="5550000001", birthDay="1980-02-03")


def test_birth_years_keep_only_complete_documents(spark):
    values = [
        envelope(b64(GOOD)),
        envelope(b64(GOOD, pad=False)),
        envelope(b64(doc(email="x@example.com", birthDay="02/03/1999"))),
        envelope(b64(doc(email="", birthDay=""))),
        envelope(b64(doc(email=None, birthDay="1970-01-01"))),
        envelope(b64(doc(email="y@example.com"))),
        envelope("a"),
        envelope("a*G!k="),
        envelope(b64("not json")),
        envelope(entries=[]),
        envelope(b64(GOOD))[:-1],
        None,
        json.dumps({"key": b64("Customer"), "zsetEntries": [{"element": b64(GOOD), "score": 0.0}]}),
        envelope(b64(GOOD), key="Other", expiredType="x", value=None),
        envelope(entries=[{"element": b64(GOOD), "Score": 0.0},
                          {"element": b64(doc(email="decoy@example.com", birthDay="1900-01-01")), "Score": 0.0}]),
    ]
    got = sorted(tuple(r) for r in profiles.customer_birth_years(records(spark, values)).collect())
    assert got == sorted([
        ("ann@example.com", "1980"),
        ("ann@example.com", "1980"),
        ("x@example.com", "02/03/1999"),
        ("", ""),
        ("ann@example.com", "1980"),
        ("ann@example.com", "1980"),
    ])


def test_quarantine_labels_agree_with_birth_years(spark):
    values = [
        None,
        "{broken",
        envelope(entries=[]),
        envelope("a"),
        envelope(b64("[1, 2]")),
        envelope(b64(doc(birthDay="1970-01-01"))),
        envelope(b64(doc(email="z@example.com"))),
        envelope(b64(GOOD)),
    ]
    labels = [r.reason for r in quality.label_change_records(records(spark, values)).orderBy("offset").collect()]
    assert labels == [
        "null_value", "bad_envelope", "no_entries", "bad_base64",
        "not_document", "no_email", "no_birthday", "ok",
    ]


def test_envelope_flags_use_the_sample_spellings(spark):
    row = profiles.decode_change_envelopes(records(spark, [envelope(b64(GOOD))])).first()
    assert (row.set_key, row.exist_type, row.ch, row.incr, row.entry_count) == ("Customer", "NONE", False, False, 1)
    assert row.first_element == b64(GOOD)


def test_risk_scores_decoding(spark):
    # Made-up risk events, including malformed and binary values.
    values = [
        '{"customer":"a@example.com","score":2,"riskDate":"2026-02-01T00:00:00.000Z"}',
        '{"customer":"a@example.com","score":"2.5"}',
        '{"customer":" A@example.com","score":-0.25}',
        '{"customer":"a@example.com","score":1.5',
        "",
        None,
        b"\xff\xfe\x00garbage",
        '{"score":3.5}',
    ]
    got = [tuple(r) for r in risk.risk_scores(records(spark, values)).collect()]
    assert got == [
        ("a@example.com", 2.0),
        ("a@example.com", None),
        (" A@example.com", -0.25),
        (None, None),
        (None, None),
        (None, None),
        (None, None),
        (None, 3.5),
    ]


def test_only_complete_json_objects_in_utf8_are_events(spark):
    # Made-up risk events with deliberate faults.
    values = [
        '{"customer":"a","score":"NaN"}', '{"customer":"a","score":"Infinity"}', ' {"customer":"a","score":1} ', "{}",
        '{"customer":"a","score":NaN}', "{'customer':'a','score':1}", '{"customer":"a","score":1} x', '{"customer":"a","score":1}}',
        b'{"customer":"\xff","score":1}', '[{"customer":"a","score":1}]', "null", '{"customer":"a","score":1',
        '{"customer":"a","score":1},"x":2', '{"customer":"a"},{"customer":"b"}', '{"customer":"a"},{"_end":1}] x', "", " ",
    ]
    table = records(spark, values)
    assert [tuple(r) for r in risk.risk_scores(table).collect()] == [("a", None), ("a", None), ("a", 1.0)] + [(None, None)] * 14
    labels = [r.reason for r in quality.label_risk_records(table).orderBy("offset").collect()]
    assert labels == ["bad_score", "bad_score", "bad_time", "no_customer"] + ["not_json"] * 13


def test_only_the_first_entry_and_strict_base64_count(spark):
    # Made-up envelopes with deliberate faults.
    values = [envelope(b64(GOOD)).replace('}], "zset', '}, 5], "zset'), envelope(b64(GOOD) + "\n")]
    assert "}, 5]" in values[0]
    table = records(spark, values)
    assert [tuple(r) for r in profiles.customer_birth_years(table).collect()] == [("ann@example.com", "1980")]
    assert [r.reason for r in quality.label_change_records(table).orderBy("offset").collect()] == ["ok", "bad_base64"]


def test_event_time_parsing(spark):
    dates = [
        "2026-02-01T00:00:06.329Z",
        "2026-02-01T00:00:06Z",
        "2026-02-01T01:00:06.5+01:00",
        "2026-02-01",
        "N/A",
        "2026-02-01T00:00:06.1234567Z",
        "2026-02-01T00:00:06",
    ]
    values = [json.dumps({"customer": "c", "score": 1, "riskDate": d}) for d in dates]
    got = [r.event_time for r in risk.parse_risk_events(records(spark, values)).orderBy("offset").collect()]
    assert got == [
        datetime(2026, 2, 1, 0, 0, 6, 329000),
        datetime(2026, 2, 1, 0, 0, 6),
        datetime(2026, 2, 1, 0, 0, 6, 500000),
        None, None, None, None,
    ]


def test_risk_labels(spark):
    values = [
        None,
        "garbage",
        '{"customer":12,"score":1,"riskDate":"2026-02-01T00:00:00Z"}',
        '{"customer":"","score":1,"riskDate":"2026-02-01T00:00:00Z"}',
        '{"customer":"c","score":"1","riskDate":"2026-02-01T00:00:00Z"}',
        '{"customer":"c","score":1,"riskDate":"N/A"}',
        '{"customer":"c","score":1.25,"riskDate":"2026-02-01T00:00:00Z"}',
    ]
    labels = [r.reason for r in quality.label_risk_records(records(spark, values)).orderBy("offset").collect()]
    assert labels == ["null_value", "not_json", "no_customer", "no_customer", "bad_score", "bad_time", "ok"]


def test_pairing_is_exact_and_many_to_many(spark):
    birth_years = spark.createDataFrame(
        [("a@x", "1980"), ("a@x", "1981"), ("B@x", "1990"), (None, "1970")], "email string, birthYear string"
    )
    scores = spark.createDataFrame(
        [("a@x", 1.0), ("a@x", 2.0), ("a@x", None), ("b@x", 3.0), (None, 4.0)], "customer string, score float"
    )
    pairs = joins.pair_birth_years_with_scores(birth_years, scores).collect()
    assert len(pairs) == 6 and all(p.email == p.customer for p in pairs)
    normalized = joins.pair_normalized(birth_years, scores).collect()
    assert len(normalized) == 7


def test_salted_join_gives_the_same_pairs(spark):
    birth_years = spark.createDataFrame(
        [("hot@x", "1980"), ("hot@x", "1981"), ("cold@x", "1990")], "email string, birthYear string"
    )
    scores = spark.createDataFrame(
        [("hot@x", float(i), 0, i) for i in range(200)] + [("cold@x", 1.0, 1, 0)],
        "customer string, score float, partition int, offset long",
    )
    plain = sorted(tuple(r) for r in joins.pair_birth_years_with_scores(birth_years, scores).collect())
    salted = sorted(
        tuple(r)
        for r in joins.pair_birth_years_with_scores(birth_years, scores, hot_keys=["hot@x"], salt_buckets=8).collect()
    )
    assert plain == salted and len(plain) == 401


def test_keyed_pairs_leave_out_null_fields(spark):
    pairs = spark.createDataFrame(
        [("a@x", "1980", "a@x", None), ("a@x", "1980", "a@x", 8.0)],
        "email string, birthYear string, customer string, score float",
    )
    values = [json.loads(r.value) for r in stream_ops.keyed_pairs(pairs).collect()]
    assert list(values[0]) == ["email", "birthYear", "customer"]
    assert list(values[1]) == ["email", "birthYear", "customer", "score"] and values[1]["score"] == 8.0


def test_kafka_options_fail_on_data_loss_by_default():
    options = kafka_options("broker:9092", "risk-events")
    assert options["startingOffsets"] == "earliest" and options["failOnDataLoss"] == "true"
    assert kafka_options("b", "t", fail_on_data_loss=False)["failOnDataLoss"] == "false"
    sink = kafka_sink_options("b", "out", "/chk")
    assert "failOnDataLoss" not in sink and sink["topic"] == "out"


def test_decoding_plan_stays_in_the_jvm(spark):
    values = [envelope(b64(GOOD))]
    plan = profiles.customer_birth_years(records(spark, values))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    optimized = profiles.customer_birth_years(records(spark, values))._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json(") == 3  # envelope, its first entry, document


def test_stream_join_plans_as_symmetric_hash_join(spark, tmp_path):
    from riskstream.sources import stream_topic_files

    folder = str(tmp_path / "topic")
    records(spark, [envelope(b64(GOOD))]).write.parquet(folder)
    stream = stream_topic_files(spark, folder)
    pairs = joins.pair_birth_years_with_scores(profiles.customer_birth_years(stream), risk.risk_scores(stream))
    query = pairs.writeStream.format("memory").queryName("plan_probe").start()
    try:
        query.processAllAvailable()
        plan = query._jsq.streamingQuery().lastExecution().executedPlan().toString()
        assert "StreamingSymmetricHashJoin" in plan
    finally:
        query.stop()


@pytest.mark.parametrize("cut", [1, 3])
def test_stream_in_batches_equals_one_batch(spark, tmp_path, cut):
    from riskstream.sources import stream_topic_files
    from riskstream.streaming.runner import RunFolders, run_to_folder

    changes = [envelope(b64(doc(email=f"c{i}@x", birthDay=f"19{50 + i}-01-01"))) for i in range(4)]
    events = [json.dumps({"customer": f"c{i % 4}@x", "score": i}) for i in range(8)]
    change_dir, risk_dir = str(tmp_path / "changes"), str(tmp_path / "risk")
    records(spark, changes[:cut]).write.parquet(change_dir)
    records(spark, events[cut:]).write.parquet(risk_dir)
    records(spark, changes[cut:]).write.mode("append").parquet(change_dir)
    records(spark, events[:cut]).write.mode("append").parquet(risk_dir)
    folders = RunFolders(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "chk"))

    def plan():
        return joins.pair_birth_years_with_scores(
            profiles.customer_birth_years(stream_topic_files(spark, change_dir, max_files_per_trigger=1)),
            risk.risk_scores(stream_topic_files(spark, risk_dir, max_files_per_trigger=1)),
        )

    streamed = sorted(tuple(r) for r in run_to_folder(spark, plan(), folders).collect())
    batch = sorted(
        tuple(r)
        for r in joins.pair_birth_years_with_scores(
            profiles.customer_birth_years(spark.read.parquet(change_dir)),
            risk.risk_scores(spark.read.parquet(risk_dir)),
        ).collect()
    )
    assert streamed == batch and len(batch) == 8


def test_stream_windows_emit_closed_windows_once(spark, tmp_path):
    from riskstream.sources import stream_topic_files
    from riskstream.streaming.runner import RunFolders, run_to_folder

    def event(hour: int, minute: int) -> str:
        return json.dumps({"customer": "c", "score": 1, "riskDate": f"2026-02-01T{hour:02d}:{minute:02d}:00Z"})

    folder = str(tmp_path / "risk")
    rows = [event(0, 5), event(0, 40), event(1, 10), event(9, 0)]
    topic = records(spark, rows).withColumn("timestamp", F.to_timestamp(F.lit("2026-02-01 00:00:00")))
    topic.withColumn("timestamp", F.col("timestamp") + F.expr("INTERVAL 0 SECONDS")).write.parquet(folder)
    kept = risk.parse_risk_events(stream_topic_files(spark, folder)).withColumn("record_time", F.col("event_time"))
    windows = stream_ops.windowed_scores(stream_ops.dated_events(stream_ops.on_time_events(kept), "1 hour"))
    folders = RunFolders(output=str(tmp_path / "out"), checkpoint=str(tmp_path / "chk"))
    got = sorted((r.window_start.hour, r.events) for r in run_to_folder(spark, windows, folders).collect())
    assert got == [(0, 2), (1, 1)]
