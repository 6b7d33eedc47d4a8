"""Stream-shaped operators: deduplication with state, keyed publishing, event-time windows,
sessions, bounded joins and per-customer state.

Every function takes and returns a DataFrame and works on a stream; the ones
without watermarks also work on batch tables. State-bounding choices are
explicit parameters: a watermark delay says how far out of order records may
arrive and still count.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskstream.functions import keyed_json
from riskstream.operators.aggregates import is_late

RECORD_KEY = ["topic", "partition", "offset"]

# How far event times may run behind the newest one seen and still be counted: on-time events, and all of them.
DEFAULT_EVENT_DELAY = "6 hours"
ANY_EVENT_DELAY = "4 days"

# How far record times may run behind the newest one seen: some change records are written two days late.
RECORD_DELAY = "3 days"

DATED_EVENT = "topic string, partition int, offset long, record_time timestamp, event_time timestamp, customer string, score float"
END_OF_EVENTS = datetime(2200, 1, 1, tzinfo=timezone.utc)


def dedupe_records(records: DataFrame, retention: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset), across micro-batches and restarts.

    Without `retention` every record key stays in the state store (exact, and
    state grows with the topic; use the RocksDB state store at scale). With
    `retention` (for example "7 days") a key is forgotten once the record-time
    watermark passes it, which bounds state but lets a redelivery older than
    that through again.
    """
    if retention is None:
        return records.dropDuplicates(RECORD_KEY)
    return records.withWatermark("timestamp", retention).dropDuplicatesWithinWatermark(RECORD_KEY)


def keyed_pairs(pairs: DataFrame) -> DataFrame:
    """Publishable records of the flagship pairing: key = customer, value = the pair as JSON.

    The value's fields are email, birthYear, customer, score in that order; a
    null field is left out, so a null score gives no score field.
    """
    return pairs.select(
        F.col("customer").alias("key"),
        keyed_json("email", "birthYear", "customer", "score").alias("value"),
    )


def keyed_clean_events(events: DataFrame) -> DataFrame:
    """Canonical records for decoded events with customer, score and event time.

    key = customer; value = JSON with customer, score and riskDate written as
    the event time in UTC with milliseconds (yyyy-MM-ddTHH:mm:ss.SSSZ).
    """
    kept = events.where(
        F.col("customer").isNotNull() & F.col("score").isNotNull() & F.col("event_time").isNotNull()
    )
    value = F.to_json(
        F.struct("customer", "score", F.col("event_time").alias("riskDate")),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"},
    )
    return kept.select("partition", "offset", F.col("customer").alias("key"), value.alias("value"))


def on_time_events(events: DataFrame) -> DataFrame:
    """Decoded events with an event time that is not more than two hours behind its record time."""
    return events.where(
        F.col("event_time").isNotNull() & ~is_late(F.col("event_time"), F.col("record_time"))
    )


def dated_events(events: DataFrame, delay: str, ends: DataFrame | None = None, distinct: bool = True) -> DataFrame:
    """Decoded events with an event time, each record once if `distinct`, and a watermark that runs `delay` behind the latest event.

    Later operators give up what they hold of times before the watermark, and so does the removal of repeated
    records. Events that arrive after the watermark has passed them are lost: `delay` must cover how late they come.
    `ends` is a stream of `end_of_events` rows, which move the watermark past all events.
    """
    rows = events.where("event_time is not null").select(*[x.split()[0] for x in DATED_EVENT.split(", ")])
    rows = rows.unionByName(ends) if ends is not None else rows
    rows = rows.withWatermark("event_time", delay)
    return rows.dropDuplicates([*RECORD_KEY, "event_time"]) if distinct else rows


def end_of_events(spark: SparkSession) -> DataFrame:
    """One row that is later than all events; its own window never closes. Its score lets it pass filters below the watermark."""
    return spark.createDataFrame([("", -1, -1, END_OF_EVENTS, END_OF_EVENTS, "", 0.0)], DATED_EVENT)


def windowed_scores(
    events: DataFrame,
    duration: str = "1 hour",
    slide: str | None = None,
) -> DataFrame:
    """Event counts, scored counts and mean score per event-time window.

    Windows align to whole multiples of their slide in UTC. Of events with a watermark,
    each window is emitted once, after the watermark passes its end; the
    aggregation combines partially before the shuffle, so a busy window never
    gathers its raw rows into one task.
    """
    window = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    grouped = events.groupBy(window.alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("score").alias("scored"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "events",
        "scored",
        "mean_score",
    )


def activity_sessions(
    events: DataFrame,
    gap: str = "30 minutes",
) -> DataFrame:
    """Per customer, maximal runs of events with consecutive gaps of at most `gap`.

    session_end is the last event time plus the gap. Of events with a watermark each
    session is emitted once, when no later event can extend it.
    """
    grouped = events.where(F.col("customer").isNotNull()).groupBy("customer", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(F.col("score").cast("double")).alias("mean_score"),
    )
    return grouped.select(
        "customer",
        F.col("s.start").alias("session_start"),
        F.col("s.end").alias("session_end"),
        "events",
        "mean_score",
    )


def bounded_pairs(
    profiles: DataFrame,
    scores: DataFrame,
    before: str = "1 hour",
    after: str = "7 days",
    watermark: str | None = RECORD_DELAY,
) -> DataFrame:
    """Flagship pairs whose risk record time r lies within [p - before, p + after] of the profile record time p.

    With watermarks on both record times the join can drop state that no later
    record can match; the watermark delay must cover how far records arrive out
    of order, or pairs inside the bound could be missed.
    """
    left = profiles.select("email", "birthYear", F.col("timestamp").alias("profile_time"))
    right = scores.select("customer", "score", F.col("timestamp").alias("risk_time"))
    if watermark:
        left = left.withWatermark("profile_time", watermark)
        right = right.withWatermark("risk_time", watermark)
    condition = (
        (F.col("email") == F.col("customer"))
        & (F.col("risk_time") >= F.col("profile_time") - F.expr(f"INTERVAL {before}"))
        & (F.col("risk_time") <= F.col("profile_time") + F.expr(f"INTERVAL {after}"))
    )
    return left.join(right, condition, "inner").select(
        "email", "birthYear", "customer", "score", "profile_time", "risk_time"
    )


JUMP_OUTPUT = (
    "partition int, offset long, customer string, event_time timestamp, score float, "
    "previous_score float, change double"
)
JUMP_STATE = "waiting binary, last_scores binary"
#: The order in which a customer's events follow each other.
_EVENT_ORDER = ["event_time", "record_time", "partition", "offset"]
#: Groups of customers that share one state; a checkpoint holds for this number only.
CUSTOMER_GROUPS = 256


def _packed(rows: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def _score_jumps(threshold: float):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, last = map(_unpacked, state.get) if state.exists else (None, None)
        parts = [] if waiting is None else [waiting]
        for rows in batches:
            if len(rows):
                times = {x: rows[x].to_numpy("datetime64[us]").view("i8") for x in ("event_time", "record_time")}
                parts.append(rows[["topic", "customer", *_EVENT_ORDER, "score"]].assign(**times))
        events = pd.concat(parts, ignore_index=True).drop_duplicates([*RECORD_KEY, "event_time"]).sort_values(_EVENT_ORDER, ignore_index=True)
        passed = int(np.searchsorted(events["event_time"], state.getCurrentWatermarkMs() * 1000, "right"))
        final, waiting = events[:passed], events[passed:]
        known = final[["customer", "score"]] if last is None else pd.concat([last, final[["customer", "score"]]], ignore_index=True)
        state.update((_packed(waiting), _packed(known.drop_duplicates("customer", keep="last"))))
        if len(waiting):
            state.setTimeoutTimestamp(int(waiting["event_time"].iloc[0]) // 1000 + 1)
        previous = known.groupby("customer", sort=False)["score"].shift()[len(known) - passed :].to_numpy("f8")
        change = final["score"].to_numpy("f8") - previous
        hit = np.abs(change) >= threshold
        if hit.any():
            found = final[hit]
            yield pd.DataFrame(
                {
                    "partition": found["partition"],
                    "offset": found["offset"],
                    "customer": found["customer"],
                    "event_time": found["event_time"].to_numpy().view("datetime64[us]"),
                    "score": found["score"],
                    "previous_score": previous[hit].astype("f4"),
                    "change": change[hit],
                }
            )

    return step


def score_jump_alerts(events: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Events whose score differs by at least `threshold` from the customer's previous event.

    Per customer, events are ordered by event time, then record time, partition and offset. Each
    event waits in state until the watermark of `events` has passed it, as no earlier one can come then.
    So alerts don't depend on the order of arrival, and repeated deliveries of a record, which are dropped, meet it there. Besides the waiting events, state holds each customer's last score.
    Customers are taken in groups, since a call for each customer costs far more than its few events. One batch's events of
    a group are sorted in memory, and its state is written anew; limit the records of a batch where a topic starts with a long history.
    """
    scored = events.where("customer is not null and score is not null").select(
        F.pmod(F.xxhash64("customer"), F.lit(CUSTOMER_GROUPS)).alias("customers"), "topic", "customer", *_EVENT_ORDER, "score"
    )
    return scored.groupBy("customers").applyInPandasWithState(
        _score_jumps(threshold), JUMP_OUTPUT, JUMP_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
