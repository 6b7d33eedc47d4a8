"""Erasure of customers from all tables, on the captured tables and on small made-up records."""

from __future__ import annotations

import base64
import json

from pyspark.sql import functions as F

from riskstream.functions import normalize_email
from riskstream.operators import erasure, profiles
from riskstream.plans import decoding, upkeep
from riskstream.sources import read_topic
from tests.test_operators import records


def test_erased_customers_are_in_no_copy_and_other_rows_stay(spark, sf_mid, tmp_path):
    archived = profiles.decode_customer_profiles(decoding.change_records(spark, sf_mid)).where("set_key = 'CustomerArchive'").select("email")
    erased = upkeep.erase_people(spark, sf_mid, archived, str(tmp_path / "clean"))
    counts = {r.source: r.n for r in erased.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert counts.get("change_topic") and counts.get("risk_topic")
    for name in ("change_topic", "risk_topic", "risk_topic_next", "profile_snapshot"):
        before = spark.read.parquet(f"{sf_mid}/{name}.parquet")
        kept = spark.read.parquet(str(tmp_path / "clean" / f"{name}.parquet"))
        apart = 0 if name == "profile_snapshot" else spark.read.parquet(str(tmp_path / "clean" / f"unreadable_{name}.parquet")).count()
        assert kept.columns == before.columns
        assert kept.exceptAll(before.select(*kept.columns)).isEmpty()
        assert kept.count() + apart + counts.get(name, 0) == before.count()
    again = upkeep.erase_people(spark, str(tmp_path / "clean"), archived.select(F.upper("email").alias("email")), str(tmp_path / "again"))
    assert again.count() == 0
    names = archived.select(normalize_email(F.col("email")).alias("e")).where("e != ''").distinct()
    left = read_topic(spark, str(tmp_path / "clean"), "risk_topic").select(normalize_email(F.col("key").cast("string")).alias("e"))
    assert left.join(names, "e", "left_semi").count() == 0


def test_every_entry_of_a_change_record_is_searched(spark):
    def entry(text: str) -> dict:
        return {"element": base64.b64encode(text.encode()).decode(), "Score": 0}

    ann, bob = json.dumps({"email": " Ann@x "}), json.dumps({"email": "bob@x"})  # made-up people
    values = [
        json.dumps({"zSetEntries": [entry(bob), entry(ann)]}),
        json.dumps({"zsetEntries": [entry("token"), entry(ann)]}),
        json.dumps({"zSetEntries": [entry(bob)]}),
        json.dumps({"zSetEntries": [{"element": "%%"}]}),
        json.dumps({"zSetEntries": [entry(ann[:-1])]}),
        '{"zSetEntries": [',
        None,
    ]
    people = spark.createDataFrame([("ANN@X",), (None,), ("",)], "email string")
    found = erasure.naming(erasure.change_emails(records(spark, values)), people, ["partition", "offset"]).orderBy("offset").collect()
    assert [r.erased for r in found] == [True, True, False, False, False, False, False]
    assert [r.readable for r in found] == [True, True, True, False, False, False, True]
