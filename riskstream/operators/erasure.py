"""Finding every record that names given people, in topics and in sorted-set snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from riskstream.functions import decode_base64_strict, json_object, normalize_email, usable, utf8_text
from riskstream.operators.plan import parse_once
from riskstream.schemas import RISK_EVENT, SET_ENTRY

_EMAIL = StructType().add("email", StringType())

#: The two spellings under which an envelope lists its entries.
ENTRY_LISTS = ("zSetEntries", "zsetEntries")


def event_emails(records: DataFrame) -> DataFrame:
    """Risk records with `emails`, those in their key and value, and `readable`, false for values that aren't JSON objects."""
    event = json_object(utf8_text("value"), RISK_EVENT)
    marked = records.withColumn("_event", event)
    readable = F.col("value").isNull() | F.col("_event").isNotNull()
    emails = F.array(utf8_text("key"), F.col("_event.customer"))
    return parse_once(marked.select(*records.columns, emails.alias("emails"), readable.alias("readable")))


def change_emails(records: DataFrame) -> DataFrame:
    """Change records with `emails`, those of the documents in all their entries, and `readable`, false where an entry can't be decoded.

    Entries that are no documents, such as tokens, can be read and name nobody.
    """

    def documents(name: str) -> Column:
        entries = json_object(utf8_text("value"), StructType().add(name, ArrayType(StringType())))[name]
        return F.transform(entries, lambda x: utf8_text(decode_base64_strict(json_object(x, SET_ENTRY)["element"])))

    marked = parse_once(records.select(
        *records.columns,
        json_object(utf8_text("value"), StructType().add("key", StringType())).isNotNull().alias("_envelope"),
        F.flatten(F.array(*[F.coalesce(documents(x), F.lit([]).cast("array<string>")) for x in ENTRY_LISTS])).alias("_documents"),
    ))
    parsed = F.transform("_documents", lambda x: F.struct(x.alias("text"), json_object(x, _EMAIL).alias("found")))
    marked = parse_once(marked.withColumn("_documents", parsed))
    broken = F.exists("_documents", lambda x: x["text"].isNull() | x["text"].startswith("{") & x["found"].isNull())
    readable = F.col("value").isNull() | F.col("_envelope") & ~broken
    emails = F.transform("_documents", lambda x: x["found"]["email"])
    return marked.select(*records.columns, emails.alias("emails"), readable.alias("readable"))


def member_emails(snapshot: DataFrame) -> DataFrame:
    """Snapshot members with `emails`, that of a document, whatever its set; all are `readable`."""
    email = json_object(F.col("member"), _EMAIL)["email"]
    return parse_once(snapshot.select(*snapshot.columns, F.array(email).alias("emails"), F.lit(True).alias("readable")))


def naming(rows: DataFrame, people: DataFrame, keys: list[str]) -> DataFrame:
    """All rows with `erased`, whether one of their `emails` is that of one of the `people`.

    Letter case and surrounding white space don't count, and null and empty emails match nothing. `keys`
    identify a row, and rows that agree in them are copies.
    """
    email = usable(normalize_email(F.col("email")))
    wanted = people.select(email.alias("_email")).where("_email is not null").distinct()
    named = rows.select(*keys, F.explode("emails").alias("email")).select(*keys, email.alias("_email"))
    found = named.join(wanted, "_email", "left_semi").select(*keys).distinct().withColumn("erased", F.lit(True))
    return rows.join(found, keys, "left").select(*rows.columns, F.coalesce("erased", F.lit(False)).alias("erased"))
