"""The mix of sources against targets worked out step by step, on small made-up rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from riskstream.llm import mixing

SCHEMA = "doc_id long, source string, size long, row string, level string"  # two further columns with names that the operator uses


def step_by_step_targets(sizes: dict, share: float) -> dict:
    """Deals the whole amount out by weight, then what is over a limit, until nothing is."""
    order = sorted(sizes, key=lambda x: (x is None, x or ""))
    weights = {x: (3, 1, 2)[k % 3] for k, x in enumerate(order)}
    targets, rest = dict.fromkeys(order, 0.0), share * sum(sizes.values())
    for _ in range(200):
        free = [x for x in order if targets[x] < 2 * sizes[x]]
        if not free or rest < 1e-9:
            break
        unit, rest = rest / sum(weights[x] for x in free), 0.0
        for x in free:
            targets[x] += unit * weights[x]
            rest += max(0.0, targets[x] - 2 * sizes[x])
            targets[x] = min(targets[x], 2 * sizes[x])
    return targets


def rows_of(amounts: dict) -> list[tuple]:
    found = []
    for source, sizes in amounts.items():
        found += [(len(found) + k, source, size, "r", "l") for k, size in enumerate(sizes)]
    return found


AMOUNTS = {
    "b": [5, 9, 400, 1, None, 0] * 50, None: [30, 30, 30], "": [2], "a": [7] * 900, "ä": [0, None], "z": list(range(500)), "hot": [11, 3] * 1500,
}


def test_sources_meet_their_targets_and_no_row_is_taken_more_than_twice(spark):
    docs = spark.createDataFrame(rows_of(AMOUNTS), SCHEMA)
    rows = mixing.planned_copies(docs, part_rows=100).collect()
    assert sorted(r.row.doc_id for r in rows) == list(range(docs.count()))
    taken, targets, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.row.source] += r.copies * (r.row.size or 0)
        largest[r.row.source] = max(largest[r.row.source], r.row.size or 0)
        targets[r.row.source] = r.target
        assert r.source_size == sum(x or 0 for x in AMOUNTS[r.row.source])
    assert targets == pytest.approx(step_by_step_targets({k: sum(x or 0 for x in v) for k, v in AMOUNTS.items()}, 1.5))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2 * largest[source]


@pytest.mark.parametrize("sizes", [{"a": 6, "b": 2, "c": 4}, {"a": 10, "b": 10, "c": 1000}, {"a": 1}, {"a": 0, None: 5}, {"a": 3, "b": 1, "c": 2, "d": 1000}])
@pytest.mark.parametrize("share", [0.5, 1.5, 2.0])
def test_targets_equal_those_dealt_out_step_by_step(spark, sizes, share):
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), share).collect()
    assert {r.source: r.target for r in found} == pytest.approx(step_by_step_targets(sizes, share))


def test_the_mix_holds_each_row_as_often_as_planned_and_runs_agree(spark):
    docs = spark.createDataFrame(rows_of({"a": [1, 2, 3] * 20, "b": [4] * 60}), SCHEMA)
    planned = mixing.planned_copies(docs, part_rows=7)
    copies = {r.row.doc_id: r.copies for r in planned.collect()}
    again = mixing.planned_copies(docs.repartition(3), part_rows=7).collect()
    assert copies == {r.row.doc_id: r.copies for r in again}
    emitted = mixing.mixed(planned)
    assert emitted.columns == docs.columns
    found = defaultdict(int)
    for r in emitted.collect():
        found[r.doc_id] += 1
    assert found == {k: n for k, n in copies.items() if n}


def test_an_empty_table_gives_no_rows(spark):
    assert mixing.planned_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_words_are_runs_without_white_space(spark):
    texts = [None, "", " \t\r\n", "a", " a\x0bb\x0c c ", "x y z"]
    found = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "k long, text string").orderBy("k").select(mixing.word_count("text").alias("n"))
    assert [r.n for r in found.collect()] == [0, 0, 0, 1, 3, 2]
