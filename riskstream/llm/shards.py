"""Global shuffle of a corpus into shards, in two passes over external storage.

The first pass scatters the rows over buckets that fit into memory: a row's id decides
its shard, and a seeded hash of its place in the input its bucket there. The second pass
shuffles each bucket by Fisher-Yates and writes it. The buckets of a shard one after
another are a random order of all its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskstream.llm.tables import read_table, whole_text
from riskstream.storage import run_folder

SHARDS = 24

#: Mean size of a bucket; each is shuffled in memory.
BUCKET_BYTES = 4 << 20


def row_bytes(text_col: str = "text") -> Column:
    """UTF-8 bytes of a text, and eight for its id."""
    return (F.octet_length(whole_text(text_col)) + 8).cast("long")


def shard_of(row_id: str | Column, shards: int) -> Column:
    """The shard with the highest hash for this id: a further shard takes rows only into itself."""
    return F.array_max(F.array(*[F.struct(F.xxhash64(row_id, F.lit(k)), F.lit(k).alias("shard")) for k in range(shards)]))["shard"]


def write_shuffled_shards(
    docs: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES, seed: int = 9,
) -> DataFrame:
    """Write all rows to `path`, a folder for each shard; return them as `row`, `shard`, and `bucket` and `place` in it.

    `numbered` turns the last two into slots, which number the rows of a shard from 0. Rows with equal or null ids share a shard, but
    not a bucket. A null text counts as empty. An empty table gives no rows.
    """
    total = docs.select(row_bytes(text_col).alias("size")).agg(F.sum("size")).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    scattered = docs.select(
        F.struct("*").alias("row"),
        shard_of(id_col, shards).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.monotonically_increasing_id()), F.lit(buckets)).alias("bucket"),
    ).repartition("shard", "bucket")
    shuffled = scattered.groupBy("shard", "bucket").agg(F.collect_list("row").alias("rows")).withColumn("rows", F.shuffle("rows", seed))
    shuffled.select("shard", "bucket", F.posexplode("rows").alias("place", "row")).write.partitionBy("shard").parquet(path)

    schema = scattered.select("bucket", F.lit(0).alias("place"), "row", "shard").schema
    return docs.sparkSession.read.schema(schema).parquet(path)


def numbered(written: DataFrame) -> DataFrame:
    """Shuffled rows with their `slot` in place of `bucket` and `place`. All other columns are moved once, so select them first."""
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    starts = starts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    joined = written.join(starts, ["shard", "bucket"])
    return joined.withColumn("slot", F.col("start") + F.col("place")).drop("bucket", "place", "start")


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands after a global shuffle into shards, and where it would go with one shard more."""
    written = write_shuffled_shards(read_table(spark, folder, "documents"), run_folder(spark, "shards"))
    size, checksum = row_bytes("row.text").alias("size"), F.crc32(whole_text("row.text")).alias("text_crc32")
    placed = numbered(written.select("row.doc_id", size, checksum, "shard", "bucket", "place"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", shard_of("doc_id", SHARDS + 1).alias("grown_shard"))
