"""Similarity digests from improbable features.

Every 64-byte window of a text has an entropy. How often each entropy occurs in the corpus
ranks the windows: the rarer, the lower. A window is a feature when it has the lowest rank
of its neighbourhood for long enough, so texts that share a passage select the same features
in it. The features go into a chain of Bloom filters, each of which takes a fixed number,
and two digests are compared by how many more bits their filters share than chance gives.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from riskstream.llm.tables import read_table, whole_text

WINDOW = 64
#: In how many of the 64 neighbourhoods that hold it a window must rank lowest.
LEAST_POPULARITY = 16
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
ENTROPIES = 1001
#: Bytes worked on at once; bounds the memory that a long text takes.
BLOCK = 1 << 17

_COUNTS = np.arange(WINDOW + 1)
#: What a byte value that occurs n times adds to the entropy of a window, in units of 2**-32 of its largest.
_TERMS = np.round(
    np.where(_COUNTS > 0, -_COUNTS / WINDOW * np.log2(np.maximum(_COUNTS, 1) / WINDOW), 0) / np.log2(WINDOW) * 2**32
).astype(np.int64)
_WEIGHTS = np.random.default_rng(64).integers(0, 2**63, WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)


def _entropies(x: np.ndarray) -> np.ndarray:
    """The entropy of each 64-byte window of `x`, from 0 to 1000."""
    n = len(x)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)  # equal bytes among the 63 before, the 63 after
    for d in range(1, min(WINDOW, n)):
        same = (x[d:] == x[:-d]).view(np.uint8)
        before[d:] += same
        after[:-d] += same
    first = _TERMS[np.bincount(x[:WINDOW], minlength=256)].sum()
    # sliding by one takes out the first byte, which occurs once more than after itself, and adds the next
    left = after[: n - WINDOW]
    entered = before[WINDOW:]
    change = _TERMS[left] - _TERMS[left + 1] + _TERMS[entered + 1] - _TERMS[entered]
    sums = np.concatenate([[first], first + np.cumsum(change)])
    return np.clip((sums * (ENTROPIES - 1) + 2**31) >> 32, 0, ENTROPIES - 1)


def _padded(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text, with zero bytes up to one window if it is shorter."""
    x = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    return x if len(x) >= WINDOW or not len(x) else np.concatenate([x, np.zeros(WINDOW - len(x), np.uint8)])


def _joined(texts: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts end to end in blocks: numbers of the texts, their bytes, and where each one ends.

    Short texts share a block, which saves most of numpy's cost for each call. A longer one
    goes through several blocks of its own, which overlap so that no neighbourhood is missed.
    """
    numbers: list[int] = []
    size = 0
    for k, x in enumerate([*texts, None]):
        if x is None or size + len(x) > BLOCK:
            if numbers:
                yield numbers, np.concatenate([texts[i] for i in numbers]), np.cumsum([len(texts[i]) for i in numbers])
            numbers, size = [], 0
        if x is not None and len(x) > BLOCK:
            for start in range(0, len(x) - 2 * WINDOW + 2, BLOCK):
                part = x[start : start + BLOCK + 2 * WINDOW - 2]
                yield [k], part, np.array([len(part)])
        elif x is not None and len(x):
            numbers.append(k)
            size += len(x)


def entropy_counts(texts: list[str | None]) -> np.ndarray:
    """How many windows of the texts have each entropy."""
    counts = np.zeros(ENTROPIES, np.int64)
    for _, x, ends in _joined([_padded(text) for text in texts]):
        inside = np.ones(len(x) - WINDOW + 1, bool)
        for end in ends[:-1]:
            inside[end - WINDOW + 1 : end] = False
        counts += np.bincount(_entropies(x)[inside], minlength=ENTROPIES)
    return counts


def _selected(x: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
    """For each text of a block, the starts of the windows that are features, in order."""
    keys = (ranks[_entropies(x)] << 32) + np.arange(len(x) - WINDOW + 1)
    # the lowest of each run of 64 keys: of the tail of one group of 64 and the head of the next
    full = np.concatenate([keys, np.full(-len(keys) % WINDOW, np.iinfo(np.int64).max)]).reshape(-1, WINDOW)
    heads = np.minimum.accumulate(full, axis=1).ravel()
    tails = np.minimum.accumulate(full[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(tails[: max(0, len(keys) - WINDOW + 1)], heads[WINDOW - 1 : len(keys)])
    first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]])) if len(lowest) else np.array([], int)
    features, start = [], 0
    for end in ends.tolist():
        last = end - 2 * WINDOW + 2  # neighbourhoods from here on reach into the next text
        if last <= start:
            features.append(np.array([keys[start : end - WINDOW + 1].min() & 0xFFFFFFFF]))
        else:
            runs = np.concatenate([[start], first[np.searchsorted(first, start, "right") : np.searchsorted(first, last)]])
            popularity = np.diff(runs, append=last)
            chosen = popularity >= min(LEAST_POPULARITY, popularity.max())
            features.append(lowest[runs[chosen]] & 0xFFFFFFFF)
        start = end
    return features


def digests(texts: list[str | None], ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text; empty for an empty one. Equal texts have equal digests."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for numbers, x, ends in _joined([_padded(text) for text in texts]):
        windows = np.lib.stride_tricks.sliding_window_view(x, WINDOW)
        for number, starts in zip(numbers, _selected(x, ends, ranks)):
            found[number].append(windows[starts].astype(np.uint64) @ _WEIGHTS)
    return [_filters(np.concatenate(hashes)) if hashes else b"" for hashes in found]


def _filters(features: np.ndarray) -> bytes:
    """Bloom filters in a chain, each with the next features in order; a repeated one counts once."""
    features = features[np.sort(np.unique(features, return_index=True)[1])]
    features ^= features >> np.uint64(29)
    features *= np.uint64(0xBF58476D1CE4E5B9)
    filters = np.arange(len(features)) // FEATURES_PER_FILTER
    bits = np.zeros((filters[-1] + 1, FILTER_BYTES * 8), bool)
    for k in range(BITS_PER_FEATURE):
        bits[filters, (features >> np.uint64(9 + 11 * k)) % np.uint64(FILTER_BYTES * 8)] = True
    return np.packbits(bits, axis=1).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """How alike two digests are, from 0 (no more than by chance) to 1 (all of the shorter is in the longer).

    Each filter of the shorter digest takes its best match in the other; filters count by
    their bits. Equal digests give 1, and an empty one is like no other.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BYTES // 8) for x in sorted((one, other), key=lambda x: (len(x), x)))
    in_a, in_b = np.bitwise_count(a).sum(axis=1, dtype=int), np.bitwise_count(b).sum(axis=1, dtype=int)
    scores = np.empty(len(a))
    for k, row in enumerate(a):
        shared = np.bitwise_count(row & b).sum(axis=1, dtype=int)
        chance = in_a[k] * in_b / (FILTER_BYTES * 8)
        most = np.minimum(in_a[k], in_b)
        scores[k] = np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max()
    return float((scores * in_a).sum() / in_a.sum())


def fit_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The rank of each entropy by how many windows of all texts have it; the rarest is 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPIES, np.int64)
        for batch in batches:
            counts += entropy_counts(batch["text"].to_pylist())
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["entropy", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "entropy long, n long")
    counts = np.zeros(ENTROPIES, np.int64)
    for row in counted.groupBy("entropy").agg(F.sum("n").alias("n")).collect():  # 1001 rows at most
        counts[row.entropy] = row.n
    ranks = np.empty(ENTROPIES, np.int64)
    ranks[np.lexsort((np.arange(ENTROPIES), counts))] = np.arange(ENTROPIES)
    return ranks


def text_digest(spark: SparkSession, ranks: np.ndarray, text: str | Column) -> Column:
    """A column with the digest of a text column, in base 64; null counts as empty."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("string")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([base64.b64encode(x).decode() for x in digests(texts.to_pylist(), shared.value)], pa.string())

    return encoded(text)


@F.arrow_udf(DoubleType())
def digest_likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """How alike two digest columns are, from 0 to 1."""
    return pa.array([likeness(*(base64.b64decode(x.as_py() or "") for x in pair)) for pair in zip(one, other)], pa.float64())


#: Rows that are worked on in order at a time.
RANGE_ROWS = 2000


def with_successors(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Rows in ranges of descending id, each range followed by the first row of the next one.

    Columns: `range`, `id`, `text`, and `extra` for that last row, which also belongs to the
    next range. The last range is followed by the very first row. Ids are integers; equal
    ones are ordered by text, and rows without an id come last.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    n, low, high = rows.agg(F.count("*"), F.min("id"), F.max("id")).first()
    width = max(1, math.ceil(((high or 0) - (low or 0) + 1) / max(1, math.ceil(n / range_rows))))
    number = F.coalesce(F.floor((F.lit(high or 0) - F.col("id")) / width), F.floor(F.lit(((high or 0) - (low or 0)) / width)) + 1)
    order = F.struct(F.coalesce(-F.col("id"), F.lit(2**63 - 1)).alias("order"), F.md5("text").alias("hash"))
    rows = rows.select(number.alias("range"), "id", "text", order.alias("place"))
    before = Window.orderBy("range")  # over one row for each range
    ranges = rows.select("range").distinct()
    ranges = ranges.select("range", F.coalesce(F.lag("range").over(before), F.max("range").over(Window.partitionBy())).alias("before"))
    firsts = rows.groupBy("range").agg(F.min_by(F.struct("id", "text", "place"), "place").alias("first"))
    extra = firsts.join(ranges, "range").select(F.col("before").alias("range"), "first.*", F.lit(True).alias("extra"))
    both = rows.withColumn("extra", F.lit(False)).union(extra)
    return both.repartition("range").sortWithinPartitions("range", "extra", "place").select("range", "id", "text", "extra")


def edited(text: str, other: str) -> str:
    """The text with its last third replaced by as much of the beginning of another one."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The digest of every document, of an edited version of it, and how alike they and the next document are."""
    docs = read_table(spark, folder, "documents")
    shared = spark.sparkContext.broadcast(fit_ranks(docs))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part["text"].to_pylist()
                own = digests(texts, shared.value)
                rows = last + list(zip(part["id"].to_pylist(), texts, own, part["extra"].to_pylist()))
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3]]
                changed = [edited(a[1], b[1]) for a, b in pairs]
                found = digests(changed, shared.value)
                last = rows[-1:]
                yield pa.RecordBatch.from_pylist([
                    {
                        "doc_id": a[0], "n_chars": len(a[1]), "edited_sha256": hashlib.sha256(text.encode("utf-8", "replace")).hexdigest(),
                        "fingerprint": base64.b64encode(a[2]).decode(), "edited_fingerprint": base64.b64encode(digest).decode(),
                        "near_edited": likeness(a[2], digest), "near_next": likeness(a[2], b[2]),
                    }
                    for (a, b), text, digest in zip(pairs, changed, found)
                ], schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = pa.schema([("doc_id", pa.int32() if kind == "int" else pa.int64()), ("n_chars", pa.int64())]
                       + [(x, pa.string()) for x in ("edited_sha256", "fingerprint", "edited_fingerprint")]
                       + [("near_edited", pa.float64()), ("near_next", pa.float64())])
    columns = f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_successors(docs).mapInArrow(compare, columns)
