"""Groups of spelling variants: words of a corpus that differ by one character.

The vocabulary's acceptor, a transducer that makes one edit, and the acceptor again are
composed; what the composition accepts are the pairs of near words. Until the edit both
acceptors are in the same state, so the pairs that start to differ in a state follow from
that state alone: two of its arcs are taken, or one of them is skipped, and then both words
go on alike. The acceptor is minimal, so words that end alike share that work.

The composition is split by initial state. A word is in one part by its first half and in
another by its last half, read backwards: one edit leaves one half as it is. Pairs of each
length have parts of their own, which keeps the halves long and the parts small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskstream.llm.tables import written

#: Characters of the words that are compared, A-Z in lower case.
LETTERS = "a-zÀ-ÿ"

LEAST_LENGTH, LEAST_COUNT = 5, 3

#: A variant's form is at least so many times as frequent.
LEAST_RATIO = 2

#: The arc of states in which a word may end.
END = ""


def text_words(text: Column, least_length: int = LEAST_LENGTH) -> Column:
    """The maximal runs of letters in a text, at least so long, with A-Z in lower case; null gives null."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(f"[{LETTERS}]{{{least_length},}}+"), F.lit(0))


def minimal_acceptor(words: Iterable[str]) -> list[dict[str, int]]:
    """The states of the smallest automaton that accepts just these words, given in order: each one's arcs by letter.

    States come after all those that they lead to; the last one is the initial state.
    """
    states: list[dict[str, int]] = []
    known: dict[tuple, int] = {}
    path, last = [{}], ""

    def close(depth: int) -> None:
        while len(path) > depth:
            arcs = path.pop()
            number = known.setdefault(tuple(arcs.items()), len(states))
            if number == len(states):
                states.append(arcs)
            if path:
                path[-1][last[len(path) - 1]] = number

    for word in words:
        shared = 0
        while shared < len(last) and last[shared : shared + 1] == word[shared : shared + 1]:
            shared += 1
        close(shared + 1)
        path += [{} for _ in word[shared:]]
        path[-1][END] = -1
        last = word
    close(0)
    return states


def _common(states: list[dict[str, int]], one: int, other: int) -> Iterator[str]:
    """What can be read on from both states."""
    left = [(one, other, "")]
    while left:
        one, other, read = left.pop()
        a, b = states[one], states[other]
        for letter in a if one == other else a.keys() & b.keys():
            if letter == END:
                yield read
            else:
                left.append((a[letter], b[letter], read + letter))


def one_edit_pairs(words: Iterable[str]) -> list[tuple[str, str]]:
    """All pairs of these words, given in order, that differ by one inserted, deleted or replaced character, each once."""
    states = minimal_acceptor(words)
    found: list[list[tuple[str, str]]] = []  # for each state, the pairs among what can be read on from it
    for number, arcs in enumerate(states):
        letters = [x for x in arcs if x != END]
        pairs = [(a + x, a + y) for a in letters for x, y in found[arcs[a]]]
        for a, b in combinations(letters, 2):
            pairs += [(a + x, b + x) for x in _common(states, arcs[a], arcs[b])]
        for a in letters:
            pairs += [(a + x, x) for x in _common(states, arcs[a], number) if x[:1] != a]
        found.append(pairs)
    return found[-1]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words of each part of a stream sorted by `backwards`, `length`, `path`."""
    part: tuple = ()
    counts: dict[str, int] = {}

    def settled() -> Iterator[pa.RecordBatch]:
        backwards, length, half = part
        if len(counts) < 2:
            return
        rows = []
        for one, other in one_edit_pairs(x[len(half) :] for x in counts):
            if len(one) == len(other) > length - len(half):
                continue  # a pair of the next length
            one, other = half + one, half + other
            n, m = counts[one], counts[other]
            if backwards:
                one, other = one[::-1], other[::-1]
                if one[: length // 2] == other[: length // 2]:
                    continue  # found by the first half
            rows += [(one, n, other, m), (other, m, one, n)]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["word", "n", "near", "near_n"])

    for batch in batches:
        for backwards, length, path, n in zip(*(batch[x].to_pylist() for x in ("backwards", "length", "path", "n"))):
            now = (backwards, length, path[: length - length // 2 if backwards else length // 2])
            if now != part:
                if part:
                    yield from settled()
                part, counts = now, {}
            counts[path] = n
    if part:
        yield from settled()


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words, at least two characters long, that one edit turns into each other, both ways round: `word`, `n`, `near`, `near_n`.

    `vocabulary` has each `word` once, with a count `n`.
    """
    length = F.length("word")
    ways = [F.struct(F.lit(way).alias("backwards"), path.alias("path")) for way, path in ((False, F.col("word")), (True, F.reverse("word")))]
    paths = vocabulary.select("n", "word", F.explode(F.array(length - 1, length)).alias("length"))  # as the longer word of a pair, or not
    paths = paths.select("n", "length", F.inline(F.array(*ways)))
    first = F.floor(F.col("length") / 2).cast("int")
    half = F.left("path", F.when(F.col("backwards"), F.col("length") - first).otherwise(first))
    parts = paths.withColumn("half", half).repartition("backwards", "length", "half").sortWithinPartitions("backwards", "length", "path")
    return parts.select("backwards", "length", "path", "n").mapInArrow(_near, "word string, n long, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the end of the chain of forms that starts at each word of a table of `word` and `form`.

    Each round doubles how far a word sees. A form is more frequent than its variant by some
    factor, so chains are short and there are no circles.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, word_col: str = "word", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row for each word of a table of occurrences that is long and frequent enough.

    `n` is its count and `n_near` the number of near words among the others. `form` is the most frequent of these, of
    equally frequent ones the first in code-point order, if it is at least twice as frequent as
    the word, and `form_n` its count; otherwise both are null. `root` is where following the forms ends, the
    word itself if it has none. Null words are left out; an empty table gives no rows.
    """
    if least_length < 2:
        raise ValueError("words of one character have no half that an edit leaves alone")
    counted = words.where(F.length(word_col) >= least_length).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = written(counted.where(F.col("n") >= least_count), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("own"), best.alias("best"))
    enough = -F.col("best.less") >= LEAST_RATIO * F.col("own")
    near = written(near.select("word", "n_near", F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "spelling")
    roots = last_forms(near.where("form is not null"))
    joined = vocabulary.join(near, "word", "left").join(roots, "word", "left")
    return joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
