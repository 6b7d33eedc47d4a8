"""Trends, peers, lost pairs, field inventories and forecasts against SQL or plain computations."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from riskstream.operators import inventory, outlook
from riskstream.plans import live, outlook as plans
from riskstream.sources import read_topic
from tests.conftest import assert_same_rows

CASES = [
    ("risk_trend_per_customer", plans.risk_trend_per_customer, plans.RISK_TREND_PER_CUSTOMER_SQL),
    ("customer_risk_vs_peers", plans.customer_risk_vs_peers, plans.CUSTOMER_RISK_VS_PEERS_SQL),
    ("pairs_lost_by_time_bound", plans.pairs_lost_by_time_bound, plans.PAIRS_LOST_BY_TIME_BOUND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf_mid, name, job, sql):
    assert_same_rows(job(spark, sf_mid), sql, sf_mid)


def test_bounds_without_any_pair_have_a_row_of_zeros(spark):
    empty = spark.createDataFrame([], "email string, customer string, timestamp timestamp")
    found = outlook.pairs_within_bounds(empty, empty, [1, 2]).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0)]


def test_fields_of_any_depth_and_type_are_listed(spark):
    # made-up messages
    texts = ['{"a":{"b":[1,{"c":null}],"B":true},"d":"x"}', '{"a":1,"a.b":2.5,"d":[]}', "[1]", "{", None, '{"a":NaN}', '{"d":"x"} {}']
    found = inventory.message_fields(spark.createDataFrame([("k", x) for x in texts], "kind string, message string"))
    assert {tuple(r)[1:]: 1 for r in found.collect()} == dict.fromkeys([
        ("a", "object", 1), ("a", "number", 1), ("a.b", "array", 1), ("a.b", "number", 1), ("a.b[]", "number", 1), ("a.b[]", "object", 1),
        ("a.b[].c", "null", 1), ("a.B", "boolean", 1), ("d", "string", 1), ("d", "array", 1),
    ], 1)


def test_the_inventory_counts_the_events_fields(spark, sf_small):
    found = {(r.path, r.json_type): r.messages for r in plans.message_field_inventory(spark, sf_small).collect() if r.kind == "event"}
    expected = Counter()
    for r in read_topic(spark, sf_small, "risk_topic").select("value").collect():
        try:
            event = json.loads(bytes(r.value).decode()) if r.value is not None else None
        except ValueError:
            continue
        if isinstance(event, dict):
            expected.update((k, inventory.JSON_TYPES[type(x)]) for k, x in event.items())
    assert found == expected and len(found) > 4


def test_forecasts_are_better_than_the_mean_and_dont_see_the_next_delivery(spark, sf_mid):
    rows = plans.forecast_customer_risk(spark, sf_mid).collect()
    assert len({r.customer for r in rows}) == len(rows) and all(r.forecast is not None for r in rows)
    history = [r.score for r in live.risk.risk_scores(read_topic(spark, sf_mid, "risk_topic").dropDuplicates(["partition", "offset"])).where("score is not null and customer is not null").collect()]
    mean = sum(history) / len(history)
    judged = [r for r in rows if r.new_records]
    gain = sum(r.new_records * ((r.new_mean - mean) ** 2 - (r.new_mean - r.forecast) ** 2) for r in judged)
    assert judged and gain > 0
    one = spark.createDataFrame([("a", 4.0), ("a", 6.0), (None, 1.0)], "customer string, score float")
    assert outlook.score_forecasts(one, spark.createDataFrame([], "customer string, birthYear string")).first().forecast == pytest.approx(5)
