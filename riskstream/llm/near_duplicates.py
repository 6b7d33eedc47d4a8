"""Near-duplicate texts by weighted MinHash signatures over multisets of word shingles.

The weight of a shingle is how often it occurs. Each shingle has a Poisson process of
points in time for every interval of weights (0,1], (1,2], (2,4], (4,8] and so on, with a
rate as large as the interval; a point has a weight within its interval and a register of
the signature. A text has the points whose weight isn't over that of its shingle, and each
register keeps the first one. Two texts agree in a register with the probability of their
weighted Jaccard similarity. Only points up to a time by which all registers are full have
to be made, so most shingles cost one comparison.

Texts that agree in a band of registers meet. Each is first compared with the first and the
last text that it meets there, so that large groups of copies make no more pairs than they
have members, and pairs whose multisets overlap enough are linked. Where texts that met are
still in different classes, each is compared with its neighbours among those that agree with it
in a second band, which are few but mostly similar. All links that are left between classes, as
among many texts that share a template, are found by a join on rare shingles: two texts can only
overlap enough if the first shingle that they share, rarest first, comes early in both. Linked
texts form classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from riskstream.llm.tables import read_table, whole_text, written
from riskstream.llm.words import mixed, shingle_hashes, word_hashes
from riskstream.operators.components import connected_components

#: Least weighted Jaccard similarity of near duplicates.
LEAST_SIMILARITY = 0.8

#: At the least similarity, texts meet in some band with a probability over 0.9999.
BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS

#: With how many others each band is combined to find neighbours.
SECOND_BANDS = 6

#: About how many points are made at a time; bounds the memory that a batch of texts takes.
BLOCK_POINTS = 1 << 18

#: Texts of a batch that are hashed and given back at a time.
SLICE_TEXTS = 1000

#: About how many texts tell which shingles are common. That only orders the shingles: any order finds the same links.
SAMPLED_TEXTS = 20000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text and how often each occurs."""
    return np.unique(shingle_hashes(word_hashes(text)), return_counts=True)


def signatures(texts: list[tuple[np.ndarray, np.ndarray]], registers: int = REGISTERS) -> np.ndarray:
    """For each text and register, a hash of the first point.

    A text is its distinct shingles, at least one, and how often each occurs. All texts are
    worked on together, which saves most of numpy's cost for each call.
    """
    text = np.repeat(np.arange(len(texts)), [len(shingles) for shingles, _ in texts])
    shingles, counts = (np.concatenate(x) for x in zip(*texts))
    processes = [(mixed(shingles), np.zeros(len(text)), np.ones(len(text)), counts, text)]
    low = 1
    while (more := counts > low).any():
        n = np.count_nonzero(more)
        states = mixed(shingles[more] + np.array([low], np.uint64) * _STEP)
        processes.append((states, np.full(n, float(low)), np.full(n, float(low)), counts[more], text[more]))
        low *= 2
    processes = [np.concatenate(x) for x in zip(*processes)]
    until = (np.log(registers) + 3) * registers / np.bincount(text, counts)
    found = np.zeros(len(texts) * registers, np.uint64)
    while len(processes[0]):
        times, places, points = _points(*processes, until, registers)
        order = np.argsort(-times)
        found[places[order]] = points[order]  # the earliest is written last
        full = np.zeros(len(found), bool)
        full[places] = True
        lacking = ~full.reshape(-1, registers).all(axis=1)
        processes = [x[lacking[processes[-1]]] for x in processes]
        until *= 2
    return found.reshape(-1, registers)


def _points(state, low, width, weight, text, until: np.ndarray, registers: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Times, places and hashes of all points up to the time of their text whose weight isn't over that of their shingle."""
    time, end, found = np.zeros(len(state)), until[text], []
    while len(state):
        state = state + _STEP
        draw = mixed(state)
        time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / width
        go_on = np.flatnonzero(time <= end)
        state, time, low, width, weight, text, end = (x[go_on] for x in (state, time, low, width, weight, text, end))
        point = mixed(draw[go_on] ^ _STEP)
        counts = low + (point & np.uint64(0xFFFFFFFF)) * 2.0**-32 * width < weight
        register = ((point >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
        found.append((time[counts], (text * registers + register.astype(np.int64))[counts], point[counts]))
    return tuple(np.concatenate(x) for x in zip(*found))


def band_hashes(texts: Iterable[str | None]) -> list[list[int] | None]:
    """For each text one hash for every band, or null without words."""
    found: list[list[int] | None] = []
    block: list[tuple] = []
    size = 0
    for text in texts:
        counted = shingle_counts(text)
        if len(counted[0]):
            block.append((len(found), counted))
            size += len(counted[0]) + 8 * REGISTERS
        found.append(None)
        if size > BLOCK_POINTS:
            _hash_bands(block, found)
            block, size = [], 0
    if block:
        _hash_bands(block, found)
    return found


def _hash_bands(block: list[tuple], found: list[list[int] | None]) -> None:
    """Put the band hashes of texts into `found`; each text is its place there and its counted shingles."""
    rows = signatures([x for _, x in block]).reshape(-1, BANDS, BAND_REGISTERS)
    sums = np.arange(BANDS, dtype=np.uint64)
    for n in range(BAND_REGISTERS):
        sums = mixed(sums * _STEP + rows[:, :, n])
    for (number, _), hashes in zip(block, sums.view(np.int64).tolist()):
        found[number] = hashes


def similarity(one: str | None, other: str | None) -> float:
    """Weighted Jaccard similarity of two texts' shingles; 0 without words."""
    (a, n), (b, m) = shingle_counts(one), shingle_counts(other)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.minimum(n[i], m[j]).sum()
    return float(shared / max(1, n.sum() + m.sum() - shared))


@F.arrow_udf(ArrayType(LongType()))
def text_bands(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The band hashes of a text column; copies next to each other are hashed once."""
    for texts in batches:
        for start in range(0, len(texts), SLICE_TEXTS):
            distinct = texts.slice(start, SLICE_TEXTS).dictionary_encode()
            hashes = band_hashes(x.as_py() for x in distinct.dictionary)
            yield pa.array(hashes, pa.list_(pa.int64())).take(distinct.indices)


@F.arrow_udf(DoubleType())
def text_similarity(one: pa.Array, other: pa.Array) -> pa.Array:
    """The similarity of two text columns."""
    return pa.array([similarity(a.as_py(), b.as_py()) for a, b in zip(one, other)], pa.float64())


def _linked(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs of nodes whose texts are similar enough, each once."""
    pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    one, other = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(one, "a").join(other, "b").where(text_similarity("text_a", "text_b") >= least).select("a", "b")


def _parted(met: DataFrame, components: DataFrame) -> DataFrame:
    """Texts that met one of another component without being compared, once for each such band: `band`, `node`, `component`.

    In groups of up to three, the first and the last have been compared with all others.
    """
    large = met.where("n > 3").select("band", "node").join(components, "node", "left")
    large = large.select("band", "node", F.coalesce("component", "node").alias("component"))
    parted = large.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return large.join(parted.select("band"), "band")


def _neighbours(parted: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of texts of different components, next to each other among those that agree in two bands, in order of a third: `a`, `b`.

    A text has at most two neighbours for each pair of bands, however many agree with it.
    """
    rows = parted.join(texts.select("node", "bands"), "node")
    others = [F.element_at("bands", F.pmod(F.array_position("bands", F.col("band")) - 1 + k, F.lit(BANDS)).cast("int") + 1) for k in range(1, SECOND_BANDS + 2)]
    rows = rows.select("band", "node", "component", *[x.alias(f"band_{k}") for k, x in enumerate(others)])
    following = []
    for k in range(SECOND_BANDS):
        order = Window.partitionBy("band", f"band_{k}").orderBy(f"band_{k + 1}", "node")
        following.append(F.lead(F.struct("node", "component")).over(order))
    found = rows.select("node", "component", F.array(*following).alias("next"))
    foreign = F.filter("next", lambda x: x["component"] != F.col("component"))
    return found.select(F.col("node").alias("a"), F.explode(F.transform(foreign, lambda x: x["node"])).alias("b"))


def _common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several texts of a sample have, sorted, and how many have each."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                yield pa.RecordBatch.from_arrays([pa.array(shingle_counts(text.as_py())[0].view(np.int64))], ["shingle"])

    share = min(1.0, SAMPLED_TEXTS / max(1, texts.count()))
    sample = texts.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < share * (1 << 30)).select("text")
    rows = sample.mapInArrow(distinct, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").toArrow()
    shingles, counts = rows["shingle"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def rare_shingles(text: str, common: tuple[np.ndarray, np.ndarray], least: float) -> tuple[int, np.ndarray, np.ndarray]:
    """The weight of a text, its rarest shingles, and for each the weight of it and all that are more common.

    A text that is similar enough has at least one of these shingles.
    """
    shingles, counts = shingle_counts(text)
    known, seen = common
    rarity = np.zeros(len(shingles), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        rarity = np.where(known[at] == shingles, seen[at], 0)
    order = np.lexsort((shingles, rarity))
    rest = np.cumsum(counts[order][::-1])[::-1]
    early = rest >= least * rest[0] - 1e-6
    return int(rest[0]), shingles[order][early], rest[early]


def _pairs_between_components(texts: DataFrame, least: float) -> DataFrame:
    """All pairs of texts of different components that can be similar enough: `a`, `b`.

    The shared weight of two texts is at most what each has from their first common shingle on.
    The lighter text of a similar pair has that shingle among even fewer. Of each shingle's
    largest component, members are only paired with other components.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_common_shingles(texts))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, component, text in zip(batch["node"].to_pylist(), batch["component"].to_pylist(), batch["text"]):
                weight, shingles, rest = rare_shingles(text.as_py(), shared.value, least)
                same = [pa.array(np.full(len(rest), x, np.int64)) for x in (node, component, weight)]
                yield pa.RecordBatch.from_arrays([*same, pa.array(shingles.view(np.int64)), pa.array(rest)], ["node", "component", "weight", "shingle", "rest"])

    columns = "node long, component long, weight long, shingle long, rest long"
    rows = written(texts.select("node", "component", "text").mapInArrow(rare, columns), "near_duplicates")
    sizes = rows.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("k"))
    rows = written(rows.join(largest.where("k > 1").drop("k"), "shingle"), "near_duplicates")

    needed = least / (1 + least)  # share of both weights together that similar texts have in common
    light = rows.where(F.col("rest") >= 2 * needed * F.col("weight") - 1e-6).alias("a")
    fits = F.expr("a.shingle = b.shingle and a.component != b.component and a.weight <= b.weight") & (
        F.least("a.rest", "b.rest") >= needed * (F.col("a.weight") + F.col("b.weight")) - 1e-6
    )
    in_largest, others = F.col("component") == F.col("largest"), F.col("component") != F.col("largest")
    found = [light.where(others).alias("a").join(rows.alias("b"), fits), light.where(in_largest).alias("a").join(rows.where(others).alias("b"), fits)]
    one, other = (x.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")) for x in found)
    return one.union(other)


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST_SIMILARITY) -> DataFrame:
    """All rows as the struct `row`, with `text_key` and `class_id`, the least id of their class.

    Equal texts are always in one class. Texts without words, null ones included, are like
    no other: each row is a class of its own.
    """
    key = F.unhex(F.md5(whole_text(text_col)))
    keyed = docs.select(F.col(id_col).alias("id"), key.alias("text_key"), F.col(text_col).alias("text"))
    # all texts are hashed where they are read, so that this moves and keeps hashes only
    signed = keyed.select("id", "text_key", text_bands("text").alias("bands"))
    distinct = signed.groupBy("text_key").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    # texts without words go after the write: a filter before it would compute all signatures twice
    nodes = written(distinct.withColumn("node", F.monotonically_increasing_id()), "near_duplicates").where("bands is not null")

    bands = nodes.select("node", F.explode("bands").alias("band"))
    ends = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n")).where("n > 1")
    met = written(bands.join(ends, "band"), "near_duplicates")
    compared = nodes.join(met.select("node").distinct(), "node").select("node", "text_key", "bands")
    whole = keyed.groupBy("text_key").agg(F.first("text").alias("text"))
    texts = written(whole.join(compared, "text_key").select("node", "text", "bands"), "near_duplicates")
    pairs = met.select(F.explode(F.array("first", "last")).alias("a"), F.col("node").alias("b"))
    components = connected_components(_linked(pairs, texts, least))
    parted = written(_parted(met, components), "near_duplicates")
    if not parted.isEmpty():
        apart = parted.select("node", "component").distinct()
        unsettled = written(apart.join(texts.select("node", "text", "bands"), "node"), "near_duplicates")
        components = connected_components(components.union(_linked(_neighbours(parted, unsettled), unsettled, least)))
        merged = unsettled.drop("component", "bands").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        pairs = _pairs_between_components(merged, least)
        components = connected_components(components.union(_linked(pairs, unsettled, least)))

    grouped = nodes.select("node", "text_key", "id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    classes = grouped.groupBy("component").agg(F.min("id").alias("class_id"))
    classes = grouped.join(classes, "component").select("text_key", "class_id")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), key.alias("text_key"))
    return rows.join(classes, "text_key", "left").select("row", "text_key", F.coalesce("class_id", "own_id").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicate_classes(docs).select("row.doc_id", "class_id")
