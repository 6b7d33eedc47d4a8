"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.storage import ensure_rdd_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The least node that each node is connected to: `node`, `component`.

    `links` has two columns of one orderable type, in any direction; rows with a null are
    left out, and a node without links has no row. Each round links every node to the least
    of its neighbours, first from its larger neighbours and then from its smaller ones, which
    keeps groups connected and shortens chains to a logarithm of their length. Rounds go on until nothing
    changes. Each one is checkpointed to the shared checkpoint folder.
    """
    ensure_rdd_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where(a != b).distinct().checkpoint()
    state = _state(edges)
    while True:
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("m")).select("node", F.least("node", "m").alias("m"))
        edges = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("m").alias("component"))
        edges = edges.distinct()
        least = edges.groupBy("node").agg(F.min("component").alias("m"))
        joined = edges.join(least, "node")
        edges = joined.select(F.explode(F.array("node", "component")).alias("node"), F.col("m").alias("component"))
        edges = edges.where("node != component").distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            return edges


def _state(edges: DataFrame) -> tuple:
    """A number of rows and a sum of hashes that tell whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
