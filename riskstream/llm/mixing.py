"""Mixing of a corpus's sources to target weights by systematic sampling.

Every source gets a target size, and so each of its rows the same number of expected
copies, a fraction. Those numbers are summed along the rows of the source, one random
offset is added, and a row is emitted once for each integer that its sum passes.

Rows stand in order of size. A source's total then differs from its target by little more
than its largest row, however much the sizes differ. The places of rows come from counts of
small parts of each source, so that a large source is dealt out over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.llm.tables import read_table, written

#: About how many rows are put in order at once.
PART_ROWS = 1000

#: Weights of the sources in order of name, over and over.
WEIGHTS = (3, 1, 2)

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, weights: Sequence[int] = WEIGHTS, most: float = 2.0) -> DataFrame:
    """`source`, `source_size` and `target` for a table of sources and their sizes.

    The targets together are `share` times all sizes, dealt out by weight. None is over `most`
    times the size of its source; what is over goes to the others by weight. Sources take
    their weights in order of name, null last.

    All sources below their limit have the same target for a weight of one, the level. Of the
    sources in order of the level at which they reach their limit, those up to some place are
    at the limit and the others share the rest.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.lit(list(weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = sizes.withColumns({"weight": weight, "limit": most * F.col("source_size")}).withColumn("full_at", F.col("limit") / F.col("weight"))
    filled = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before, onward = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.least(F.lit(share), F.lit(most)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limited.withColumn("level", rest / F.sum("weight").over(onward))
    levels = levels.withColumn("place", F.row_number().over(filled))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least("limit", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def planned_copies(
    docs: DataFrame, source_col: str = "source", size_col: str = "size", share: float = 1.5, weights: Sequence[int] = WEIGHTS,
    most: float = 2.0, seed: int = 13, part_rows: int = PART_ROWS,
) -> DataFrame:
    """All rows as the struct `row`, with their `source_size`, `target`, and `copies`, how often the mix takes them.

    Sizes are whole numbers; a null one counts as 0. Null is a source of its own. No row is taken more
    than `most` times, rounded up. Rows of one size in a source stand in the order of a hash
    over all columns but maps, so runs agree; rows that are equal throughout may have different numbers of copies.
    An empty table gives no rows.
    """
    hashed = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(F.lit(seed), *hashed).alias("draw"))
    rows = written(rows.withColumn("level", F.floor(8 * F.log2(F.col("size") + 1.0)).cast("int")), "mixing")

    levels = rows.groupBy("source", "level").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    targets = source_targets(levels.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, most)
    known = levels.select(F.col("source").alias("s"), F.col("level").alias("l"), F.ceil(F.col("n") / part_rows).alias("parts"))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("level") == F.col("l"))
    dealt = rows.join(known, same).withColumn("part", F.pmod("draw", "parts")).drop("s", "l", "parts")

    part = ["source", "level", "part"]
    before = Window.partitionBy("source").orderBy("level", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*part).agg(F.count("*").alias("n")).withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    plan = starts.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in part], "start", "source_size", "target")

    place = F.row_number().over(Window.partitionBy(*part).orderBy("size", "draw"))
    placed = dealt.withColumn("place", place).join(plan, F.expr("source <=> _source and level = _level and part = _part"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / (1 << 30)
    passed = [F.floor(offset + expected * (F.col("start") + F.col("place") - k)) for k in (0, 1)]
    return placed.select("row", "source_size", "target", (passed[0] - passed[1]).cast("long").alias("copies"))


def mixed(planned: DataFrame) -> DataFrame:
    """The mix itself: every row as often as `planned_copies` says."""
    return planned.where("copies > 0").select(F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), "row.*").drop("copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and what its source was to give."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count("text").alias("size"))
    planned = planned_copies(docs)
    return planned.select("row.doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("copies")).alias("taken"))
