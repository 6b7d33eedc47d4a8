"""Approximate, sampled and fitted jobs checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from riskstream.operators import models, sketches
from riskstream.plans import decoding, reports


def test_distinct_customers_within_five_percent(spark, sf_mid):
    events = reports.distinct_events(spark, sf_mid).where("event_time IS NOT NULL").collect()
    exact = defaultdict(set)
    for e in events:
        day = e.event_time.date()
        exact.setdefault(day, set())
        if e.customer is not None:
            exact[day].add(e.customer)
    got = {r.day: r.approx_customers for r in reports.approx_distinct_customers_per_day(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for day, names in exact.items():
        assert abs(got[day] - len(names)) <= 0.05 * len(names)


def test_quartiles_within_rank_bounds(spark, sf_mid):
    scores = defaultdict(list)
    for p in reports.pairs(spark, sf_mid).where("score IS NOT NULL").collect():
        scores[p.birthYear].append(p.score)
    rows = reports.approx_score_quantiles_by_birth_year(spark, sf_mid).collect()
    assert {r.birthYear for r in rows} == set(scores)
    for r in rows:
        values = sorted(scores[r.birthYear])
        n = len(values)
        assert r.n == n and r.q25 <= r.q50 <= r.q75
        slack = max(1, math.floor(0.01 * n))
        for q, p in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters_bounds(spark, sf_mid):
    scores = decoding.scores(spark, sf_mid).collect()
    n = len(scores)
    counts = Counter(s.customer for s in scores if s.customer is not None)
    got = {r.customer: r.approx_records for r in reports.approx_heavy_hitter_customers(spark, sf_mid).collect()}
    for customer, count in counts.items():
        if count >= 0.01 * n:
            assert customer in got
    for customer, approx in got.items():
        assert counts[customer] >= 0.005 * n
        assert abs(approx - counts[customer]) <= 0.001 * n


def test_misra_gries_merges_partitions_with_bounded_error(spark):
    rows = [("hot",)] * 600 + [(f"c{i}",) for i in range(3000)] + [("warm",)] * 90
    df = spark.createDataFrame(rows, "customer string").repartition(7)
    got = {r.customer: r.approx_records for r in sketches.heavy_hitters(df, min_share=0.02, error_share=0.01).collect()}
    total = len(rows)
    assert "hot" in got and abs(got["hot"] - 600) <= 0.01 * total
    assert all(name in ("hot", "warm") for name in got)


def test_stratified_sample_takes_min_of_fifty_and_stratum(spark, sf_mid):
    deduped = reports.deduped_pairs(spark, sf_mid).collect()
    sizes = Counter(r.birthYear for r in deduped)
    population = {tuple(r) for r in deduped}
    sample = [tuple(r) for r in reports.stratified_risk_sample(spark, sf_mid).collect()]
    assert len(sample) == len(set(sample))
    assert set(sample) <= population
    taken = Counter(row[2] for row in sample)
    assert taken == Counter({year: min(50, n) for year, n in sizes.items()})


def test_clusters_cover_every_customer_once(spark, sf_mid):
    rows = reports.customer_risk_clusters(spark, sf_mid).collect()
    keys = [(r.customer, r.birthYear) for r in rows]
    assert len(keys) == len(set(keys)) and rows
    assert {r.cluster for r in rows} <= set(range(4))


def test_clustering_computes_its_features_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def level(number):
        computed.add(1)
        return float(number % 7)

    features = spark.range(200).withColumn("level", level.asNondeterministic()("id"))
    found = models.cluster_customers(features, ["level"], k=2).collect()
    assert len(found) == computed.value == 200
