"""Benchmark passages in documents, found by greedy string tiling.

A document and a benchmark item that share five consecutive words are compared. The
longest run of words that both have is marked in both, then the longest among what is
still unmarked, and so on down to five words. The share of the item's words that are
marked in the end doesn't depend on their order, so a passage whose sentences were moved
about is found as well. Shared runs are found by Karp-Rabin hashes of five words each.

The items are broadcast in blocks of bounded size, with one pass over the documents for
each block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskstream.llm.tables import read_table
from riskstream.llm.words import SHINGLE_WORDS, shingle_hashes, word_hashes

#: Share of an item's words that a document must have.
LEAST_COVERED = 0.8

#: Text of the items that are broadcast at a time.
BLOCK_BYTES = 16 << 20


class SeedIndex:
    """Where every five consecutive words of the items stand, sorted by hash.

    Items of fewer than five words can't be told from chance and are never found.
    """

    def __init__(self, texts: list[str | None]):
        words = [word_hashes(text) for text in texts]
        self.lengths = np.array([len(x) for x in words], np.int64)
        long = [k for k, x in enumerate(words) if len(x) >= SHINGLE_WORDS]
        seeds = [shingle_hashes(words[k]) for k in long]
        hashes = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.items = np.repeat(np.array(long, np.int64), [len(x) for x in seeds])[order]
        self.starts = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(x)) for x in seeds]])[order]
        bits = max(10, math.ceil(math.log2(len(hashes) + 1)) + 5)
        self.shift = np.uint64(64 - bits)
        self.seen = np.zeros(1 << bits, bool)  # first bits of all hashes, to pass over most words quickly
        self.seen[self.hashes >> self.shift] = True

    def covered(self, text: str | None, least: float) -> list[tuple[int, float]]:
        """Items of which at least this share stands in the text, with the share."""
        words = word_hashes(text)
        if len(words) < SHINGLE_WORDS or not len(self.hashes):
            return []
        shingles = shingle_hashes(words)
        places = np.flatnonzero(self.seen[shingles >> self.shift])
        first = np.searchsorted(self.hashes, shingles[places], "left")
        n = np.searchsorted(self.hashes, shingles[places], "right") - first
        if not n.any():
            return []
        seeds = np.repeat(first - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        places, items, starts = np.repeat(places, n), self.items[seeds], self.starts[seeds]
        found = []
        for item in np.unique(items).tolist():
            own = items == item
            share = tiled(starts[own], places[own], self.lengths[item], least) / self.lengths[item]
            if share >= least:
                found.append((item, float(share)))
        return found


def tiled(starts: np.ndarray, places: np.ndarray, length: int, least: float = 0.0) -> int:
    """How many of an item's words greedy string tiling marks, or 0 if they can't reach the share `least`.

    `starts` and `places` are the positions in the item and in the text of all common seeds.
    """
    reach = np.zeros(length + 1, np.int64)
    np.add.at(reach, starts, 1)
    np.add.at(reach, starts + SHINGLE_WORDS, -1)
    if np.count_nonzero(np.cumsum(reach)) < least * length:
        return 0
    order = np.lexsort((starts, places - starts))
    starts, places = starts[order], places[order]
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(places) != 1)) + 1
    firsts, lasts = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(starts)]])
    runs = [(-(b - a + SHINGLE_WORDS - 1), int(starts[a]), int(places[a])) for a, b in zip(firsts.tolist(), lasts.tolist())]
    heapq.heapify(runs)
    in_item, in_text = set(), set()
    while runs and len(in_item) < length:
        size, start, place = heapq.heappop(runs)
        free = [k for k in range(-size) if start + k not in in_item and place + k not in in_text]
        if len(free) == -size:
            in_item.update(range(start, start - size))
            in_text.update(range(place, place - size))
            continue
        begin = 0
        for k in range(1, len(free) + 1):  # what is left of a run competes anew by its length
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - begin >= SHINGLE_WORDS:
                    heapq.heappush(runs, (begin - k, start + free[begin], place + free[begin]))
                begin = k
    return len(in_item)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", least: float = LEAST_COVERED, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row for each document and item that it holds: `id`, `item` and `covered`, the share of the item's words.

    Null and empty texts match nothing. Repeated rows give repeated matches.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = [docs.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()]
    matches = docs.sparkSession.createDataFrame([], "id {}, item {}, covered double".format(*kinds))
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        names = docs.sparkSession.createDataFrame([(k, x.item) for k, x in enumerate(chosen)], f"number int, item {kinds[1]}")
        search = _search(docs.sparkSession, [x.text for x in chosen], least)
        found = docs.mapInArrow(search, f"id {kinds[0]}, number int, covered double")
        matches = matches.union(found.join(names, "number").select("id", "item", "covered"))
    return matches


def _search(spark: SparkSession, texts: list[str], least: float):
    shared = spark.sparkContext.broadcast(SeedIndex(texts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, *x) for k, text in enumerate(batch["text"]) for x in shared.value.covered(text.as_py(), least)]
            rows, items, shares = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(items, pa.int32()), pa.array(shares, pa.float64())],
                ["id", "number", "covered"],
            )

    return search


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark: how many items, and the largest share of one."""
    matches = benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return matches.groupBy(F.col("id").alias("doc_id")).agg(
        F.max("covered").alias("covered"),
        F.array_join(F.array_sort(F.collect_set(F.col("item").cast("string"))), ",").alias("items"),
    )
