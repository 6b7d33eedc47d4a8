"""Declared schemas for topic records, change envelopes, customer documents and risk events.

Every field is nullable. JSON is decoded against these fixed schemas; nothing is
inferred, undeclared keys are ignored and missing keys become null. Key names
match case-sensitively.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The record layout a topic reader returns: Spark's Kafka source columns.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

TOPIC_COLUMNS = [f.name for f in TOPIC_RECORD.fields]

# One sorted-set member inside a change envelope. Entries stay text until one is read, so that
# a broken entry doesn't spoil the others. The envelope repeats its
# entries under a second, lower-case spelling ("zsetEntries" with "score");
# only the "zSetEntries" copy is declared, so the other is ignored.
SET_ENTRY = StructType(
    [
        StructField("element", StringType()),
        StructField("Score", DoubleType()),
    ]
)

# A change to a key-value store sorted set, as published by the change feed.
CHANGE_ENVELOPE = StructType(
    [
        StructField("key", StringType()),
        StructField("existType", StringType()),
        StructField("Ch", BooleanType()),
        StructField("Incr", BooleanType()),
        StructField("zSetEntries", ArrayType(StringType())),
    ]
)

# The customer profile document carried, base64-encoded, in a set entry.
CUSTOMER_DOCUMENT = StructType(
    [
        StructField("customerName", StringType()),
        StructField("email", StringType()),
        StructField("phone", StringType()),
        StructField("birthDay", StringType()),
    ]
)

PROFILE_FIELDS = [f.name for f in CUSTOMER_DOCUMENT.fields]

# A customer risk event. The score is a 32-bit float; a quoted score is not a
# number and decodes to null while the other fields survive.
RISK_EVENT = StructType(
    [
        StructField("customer", StringType()),
        StructField("score", FloatType()),
        StructField("riskDate", StringType()),
    ]
)

# Sorted-set snapshot of the key-value store.
PROFILE_SNAPSHOT = StructType(
    [
        StructField("set_key", StringType()),
        StructField("member", StringType()),
        StructField("score", DoubleType()),
    ]
)
