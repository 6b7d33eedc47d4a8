"""Near words and their forms against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from riskstream.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def made_up_words(seed: int, n: int, letters: str = "abé", shortest: int = 5) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(shortest, shortest + 3))) for _ in range(n)]


@pytest.mark.parametrize("seed", range(8))
def test_composition_accepts_just_the_pairs_one_edit_apart(seed):
    words = sorted({*made_up_words(seed, 60, "ab", 1), "", "a", "aa"})
    found = [tuple(sorted(x)) for x in spelling.one_edit_pairs(words)]
    assert sorted(found) == [x for x in combinations(words, 2) if one_edit(*x)]


def test_the_acceptor_shares_equal_endings_and_takes_very_long_words():
    assert len(spelling.minimal_acceptor(["bat", "bats", "cat", "cats"])) == 5
    long = "ab" * 20000
    assert [tuple(sorted(x)) for x in spelling.one_edit_pairs([long, long + "a"])] == [(long, long + "a")]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(1)
    vocabulary = sorted({*made_up_words(2, 250), "x" * 300, "x" * 301})
    occurrences = [x for x in vocabulary for _ in range(draw.choice([1, 2, 3, 3, 4, 6, 8, 12, 30]))] + [None, "", "abc", "abc", "abc"]
    draw.shuffle(occurrences)
    counts = {x: n for x, n in Counter(occurrences).items() if n >= 3 and x and len(x) >= 5}
    table = spark.createDataFrame([(x, "r", 1) for x in occurrences], "word string, root string, n long")
    found = {r.word: r for r in spelling.spelling_variants(table).collect()}
    near = {x: [y for y in counts if one_edit(x, y)] for x in counts}
    forms = {x: min(ys, key=lambda y: (-counts[y], y)) for x, ys in near.items() if ys}
    forms = {x: y for x, y in forms.items() if counts[y] >= 2 * counts[x]}
    assert set(found) == set(counts)
    for word, row in found.items():
        root = word
        while root in forms:
            root = forms[root]
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (counts[word], len(near[word]), forms.get(word), counts.get(forms.get(word)), root)
    assert max(len(x) for x in near.values()) > 3 and any(forms.get(forms.get(x)) for x in forms)


def test_an_empty_table_gives_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_letters_in_lower_case(spark):
    table = spark.createDataFrame([("Hello, WORLDÉ abcd x1Überfluß",), (None,), ("",)], "text string")
    found = [r.w for r in table.select(spelling.text_words(table["text"]).alias("w")).collect()]
    assert found == [["hello", "worldÉ", "Überfluß"], None, []]
