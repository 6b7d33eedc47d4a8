"""Jobs that mend or clean what is stored: lost pairs in an output topic, and people who must be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType, StructType

from riskstream.functions import json_object
from riskstream.operators import erasure, profiles, risk
from riskstream.operators.joins import PAIR_COLUMNS
from riskstream.plans import decoding
from riskstream.plans.live import CHANGE_TOPIC, DELIVERIES, SNAPSHOT
from riskstream.sources import read_snapshot, read_topic
from riskstream.storage import run_folder
from riskstream.streaming.operators import keyed_pairs

_PAIR = StructType().add("email", StringType()).add("birthYear", StringType()).add("customer", StringType()).add("score", FloatType())


def missing_pairs(changes: DataFrame, events: DataFrame, published: DataFrame) -> DataFrame:
    """Pairs that the records of two topics give more often than an output topic has them, each once with its numbers.

    No pair is made to be counted: equal profiles and equal scores are counted first, and the counts multiplied.
    """
    years = profiles.customer_birth_years(changes).groupBy("email", "birthYear").agg(F.count("*").alias("n"))
    scores = risk.risk_scores(events).groupBy("customer", "score").agg(F.count("*").alias("m"))
    due = years.join(scores, F.col("email") == F.col("customer")).select(*PAIR_COLUMNS, (F.col("n") * F.col("m")).alias("due"), F.lit(0).cast("long").alias("published"))
    there = published.select(json_object(F.col("value"), _PAIR).alias("pair")).select("pair.*", F.lit(0).cast("long").alias("due"), F.lit(1).cast("long").alias("published"))
    counts = due.unionByName(there).groupBy(*PAIR_COLUMNS).agg(F.sum("due").alias("due"), F.sum("published").alias("published"))
    return counts.where("due > published").withColumn("missing", F.col("due") - F.col("published"))


def repair_published_pairs(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Publish the pairs that a topic folder lacks, each as often as it is missing; returns them with their numbers."""
    found = missing_pairs(decoding.change_records(spark, base_dir), decoding.risk_records(spark, base_dir), spark.read.schema("key string, value string").parquet(topic))
    path = run_folder(spark, "repair_published_pairs")
    found.write.parquet(path)  # what is missing must be known before the topic changes
    found = spark.read.schema(found.schema).parquet(path)
    keyed_pairs(found.select(*PAIR_COLUMNS, F.explode(F.sequence(F.lit(1), "missing")))).write.mode("append").parquet(topic)
    return found


def erase_people(spark: SparkSession, base_dir: str, people: DataFrame, output: str) -> DataFrame:
    """Write copies of all four tables without the rows that name the people, by `email`; returns `source`, `partition` and `offset` of those rows.

    Under `output`, each copy has the table's name. Topic records that can't be decoded may still name someone; they
    are set apart in a table of their own, with `unreadable_` before the name.
    """
    record = ["topic", "partition", "offset"]
    tables = {name: (erasure.event_emails(read_topic(spark, base_dir, name)), record) for name in DELIVERIES}
    tables[CHANGE_TOPIC] = (erasure.change_emails(read_topic(spark, base_dir, CHANGE_TOPIC)), record)
    tables[SNAPSHOT] = (erasure.member_emails(read_snapshot(spark, base_dir)), ["set_key", "member"])
    erased = None
    for name, (rows, keys) in tables.items():
        marked = erasure.naming(rows, people, keys)
        fate = F.when(F.col("erased"), "erased").when(F.col("readable"), "kept").otherwise("unreadable")
        path = f"{run_folder(spark, 'erase_people')}/{name}"
        marked.withColumn("fate", fate).drop("emails", "readable", "erased").write.partitionBy("fate").parquet(path)
        split = spark.read.schema(marked.drop("emails", "readable", "erased").withColumn("fate", F.lit("")).schema).parquet(path)
        split.where("fate = 'kept'").drop("fate").write.parquet(f"{output}/{name}.parquet")
        if keys == record:
            split.where("fate = 'unreadable'").drop("fate").write.parquet(f"{output}/unreadable_{name}.parquet")
        place = ["partition", "offset"] if keys == record else [F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset")]
        gone = split.where("fate = 'erased'").select(F.lit(name).alias("source"), *place)
        erased = erased.unionByName(gone) if erased else gone
    return erased


def erase_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase the customers whose documents were moved to the archive set."""
    archived = profiles.decode_customer_profiles(decoding.change_records(spark, base_dir)).where("set_key = 'CustomerArchive'").select("email")
    return erase_people(spark, base_dir, archived, f"{run_folder(spark, 'erase_customers')}/tables")
