"""Successors and digests of texts, against a plain ordering, on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from riskstream.llm import digests

SCHEMA = "doc_id long, text string, range string, extra string"  # two further columns with names that operators use


@pytest.mark.parametrize("range_rows", [1, 3, 1000])
def test_each_row_is_followed_by_the_next_one_in_descending_order_of_id(spark, range_rows):
    draw = random.Random(range_rows)
    ids = draw.sample(range(200), 30) + [10**12]
    docs = spark.createDataFrame([(k, f"text {k}", "r", "e") for k in ids], SCHEMA).repartition(4)
    rows = digests.with_successors(docs, range_rows=range_rows).collect()
    found = {a.id: b.id for a, b in zip(rows, rows[1:]) if not a.extra}
    order = sorted(ids, reverse=True)
    assert found == dict(zip(order, order[1:] + order[:1]))
    assert sum(not r.extra for r in rows) == len(ids)


def test_ties_nulls_and_an_empty_table(spark):
    rows = [(1, "a", "", ""), (1, "a", "", ""), (1, None, "", ""), (None, "b", "", ""), (None, None, "", "")]
    found = digests.with_successors(spark.createDataFrame(rows, SCHEMA), range_rows=2).collect()
    assert sum(not r.extra for r in found) == 5 and all(r.text is not None for r in found)
    assert digests.with_successors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_texts_have_equal_digests_and_edits_keep_them_alike(spark):
    draw = random.Random(3)
    one, other = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(400)) for _ in range(2))
    ranks = digests.fit_ranks(spark.createDataFrame([(1, one), (2, other)], "doc_id long, text string"))
    a, same, near, far, empty = digests.digests([one, one, one[:-200] + other[:200], other, ""], ranks)
    assert a == same and digests.likeness(a, a) == 1
    assert digests.likeness(a, near) > 0.7 > 0.3 > digests.likeness(a, far)
    assert isinstance(empty, bytes) and np.isfinite(digests.likeness(empty, a))
