"""Connected components on chains and stars."""

from riskstream.operators.components import connected_components


def test_long_chain_and_star_are_one_group_each(spark):
    chain = [(k, k + 1) for k in range(500)]
    star = [(1000, 1001 + k) for k in range(2000)]
    found = connected_components(spark.createDataFrame(chain + star + [(7, None), (9, 9)], "a long, b long"))
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 500), (1000, 2000)}
