"""Corpus operators against brute force, exact round trips and planted passages on small made-up rows."""

from __future__ import annotations

import random
import re
import time
import unicodedata

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from riskstream.llm import bpe, language, lines, near_duplicates, pages, shards, surrogates, tiling
from riskstream.llm.licences import NOTICES, PHRASES, NoticeAutomaton, words_of
from riskstream.llm.tables import written

SCHEMA = "doc_id long, text string, band string, row string"  # two further columns with names that operators use


def table(spark, texts):
    return spark.createDataFrame([(k, x, "b", "r") for k, x in enumerate(texts)], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]


def test_tokens_equal_the_tokenizers_library():
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set"), "byte_bpe_50k.json")
    theirs, ours = Tokenizer.from_file(path), bpe.read_tokenizer(path)
    theirs.no_truncation()
    many = ["".join(random.Random(k).choices(["a", "the", " ", "  ", "'s", "\n", "é", "漢", "🙂", "12", ".", "<|endoftext|>", "ing"], k=k % 90)) for k in range(3000)]
    many += ["ab" * 5000, " ".join(words(2, 150_000))]  # longer than a block
    ids = [x.ids for x in theirs.encode_batch(many, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in ours.encode_all(many)] == ids
    for text in ["", " ", "Hello  world,\n\n it's 2024!", "éèß 漢字 🙂‍", "a" * 3000, "\t x \r\n", " ".join(words(1, 300))]:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids
        assert ours.decode(ours.encode(text)) == theirs.decode(ids, skip_special_tokens=False)


def test_repeated_windows_keep_their_first_occurrence(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\nd\ny", None, "", "a\nb", "a\nb\nc", "\n\n\n\n"]
    found = {r.doc_id: (r.text, r.n_removed) for r in lines.remove_repeated_lines(table(spark, texts)).select("row.*", "n_removed").collect()}
    assert found == {0: (texts[0], 0), 1: ("x\ny", 4), 2: (None, 0), 3: ("", 0), 4: ("a\nb", 0), 5: ("", 3), 6: (texts[6], 0)}
    assert lines.remove_repeated_lines(table(spark, [])).count() == 0


def test_shards_hold_every_row_once_and_grow_into_the_new_one(spark, tmp_path):
    docs = table(spark, [None, "", *["same"] * 50, *words(2, 100)])
    placed = shards.numbered(shards.write_shuffled_shards(docs, str(tmp_path / "out"), 4, bucket_bytes=100))
    rows = placed.select("row.doc_id", "shard", "slot", shards.shard_of("row.doc_id", 5).alias("grown")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(152))
    for k in range(4):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))
    assert all(r.grown in (r.shard, 4) for r in rows)


def test_languages_are_those_of_the_largest_sum_of_log_probabilities(spark):
    # made-up languages with letters of their own
    texts = [("".join(random.Random(k).choices("abcd " if k % 2 else "cdef ", k=80)), "xy"[k % 2]) for k in range(60)]
    labelled = spark.createDataFrame([(k, *x) for k, x in enumerate([*texts, (None, "x"), ("abc", None)])], "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled)
    assert model.languages == ["x", "y"]
    for text, expected in [("ab ab dab", "y"), ("fef cef", "x"), ("ab dab " * 20_000, "y"), ("ef " * 50_000, "x")]:
        sums = model.log_priors.copy()
        for ngram in language.hashed_ngrams(text):
            sums += model.log_probabilities[ngram]
        assert model.predict(text)[0] == expected == model.languages[sums.argmax()]
    asked = spark.createDataFrame([(None,), ("",), ("12 -",), ("abba",)], "text string")
    assert [r.lang for r in asked.select(language.predicted_language(spark, model)["lang"].alias("lang")).collect()] == ["und"] * 3 + ["y"]


def test_documents_without_any_language_label_stay(spark):
    docs = table(spark, ["plain words", "слова", None, "", "12 - 3"]).selectExpr("*", "cast(null as string) lang")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [0, 1]


def test_near_duplicates_and_copies_share_a_class(spark):
    one = words(3, 200)
    near = [*one[:100], "changed", *one[101:]]
    texts = [" ".join(one), " ".join(near), " ".join(one), " ".join(words(4, 200)), None, "", "short", "short"]
    found = near_duplicates.near_duplicate_classes(table(spark, texts)).select("row.doc_id", "class_id").collect()
    assert dict(map(tuple, found)) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6}


def test_only_texts_that_met_another_are_kept_for_comparison(spark, monkeypatch):
    kept = []

    def noted(df, job):
        found = written(df, job)
        if "text" in df.columns:
            kept.append({r.text for r in found.collect()})
        return found

    monkeypatch.setattr(near_duplicates, "written", noted)
    one = words(3, 200)
    near = [" ".join(one), " ".join([*one[:100], "changed", *one[101:]])]
    others = [" ".join(words(20 + k, 100)) for k in range(10)]
    found = near_duplicates.near_duplicate_classes(table(spark, [*near, *others, others[0]])).select("row.doc_id", "class_id").collect()
    assert dict(map(tuple, found)) == {0: 0, 1: 0, 12: 2} | {k: k for k in range(2, 12)}
    assert kept == [set(near)]


def test_near_duplicates_are_found_among_many_texts_with_one_template(spark):
    template, texts = words(7, 304), []
    for k in range(300):  # made-up texts: 0.75 alike by their template, and 0.81 within each pair
        one, other = words(100 + k, 50), words(1000 + k, 36)
        texts += [" ".join([*template, *one]), " ".join([*template, *one[:14], *other])]
    assert near_duplicates.similarity(texts[0], texts[1]) > 0.8 > 0.76 > near_duplicates.similarity(texts[1], texts[2])
    found = near_duplicates.near_duplicate_classes(table(spark, texts)).select("row.doc_id", "class_id").collect()
    assert dict(map(tuple, found)) == {k: k - k % 2 for k in range(600)}


def test_signatures_estimate_weighted_similarity():
    shingles = np.arange(1, 101, dtype=np.uint64)
    a, b = np.full(100, 6), np.where(np.arange(100) < 50, 6, 3)  # similarity 450 / 600
    one, other = near_duplicates.signatures([(shingles, a), (shingles, b)], 4000)
    assert (one == other).mean() == pytest.approx(0.75, abs=0.03)
    assert (near_duplicates.signatures([(shingles, b)], 4000) == other).all()


def test_reordered_benchmark_passages_are_found(spark):
    item = words(5, 40)
    moved = " ".join([*words(6, 30), *item[20:], "between", *item[:20]])
    benchmark = spark.createDataFrame([("x", " ".join(item)), ("short", "too short"), ("none", None)], "item_id string, text string")
    docs = table(spark, [moved, " ".join(item[:20]), None, "", "too short"])
    found = tiling.benchmark_matches(docs, benchmark, block_bytes=50).collect()
    assert [tuple(r) for r in found] == [(0, "x", 1.0)]


def test_texts_stay_in_place_where_few_hold_benchmark_passages(spark, tmp_path):
    item = " ".join(words(5, 40))
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table(spark, [item, "other words", None]).write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.without_benchmarks(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "MapInArrow" not in plan


def test_encoding_and_decoding_share_no_task(spark, monkeypatch):
    vocabulary = {bytes([b]): b for b in range(256)} | {b"ab": 256}
    monkeypatch.setattr(bpe, "default_tokenizer", lambda: bpe.TokenAutomaton(vocabulary, [(b"a", b"b")], {}))
    found = corpus_pipeline.tokens(spark, table(spark, ["abc", None, "é"]), "")
    assert sorted((r.doc_id, r.n_tokens, r.decoded) for r in found.collect()) == [(0, 2, "abc"), (1, 0, ""), (2, 2, "é")]
    assert found._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython") == 1


def test_tokens_come_in_short_arrays():
    arrays = list(bpe._arrays(iter([b"ab"] * (2 * bpe.ARRAY_ROWS + 1)), pa.binary()))
    assert [len(x) for x in arrays] == [bpe.ARRAY_ROWS, bpe.ARRAY_ROWS, 1]


def test_phrases_stand_where_a_plain_search_finds_them():
    text = "All rights reserved. CC BY cc by-nc, GNU General Public License; all rights all rights reserved"
    tokens = words_of(text)
    places = [k for phrase in PHRASES for k in range(len(tokens)) if tokens[k : k + len(phrase.split())] == phrase.encode().split()]
    found = NoticeAutomaton(NOTICES, PHRASES).scan(text)
    assert found[:4] == (len(tokens), len(places), min(places), max(places))
    assert found[4] == "cc-by,gpl,reserved"
    assert NoticeAutomaton(NOTICES, PHRASES).scan(None)[:5] == (0, 0, None, None, "")


def test_main_text_leaves_out_what_surrounds_the_article():
    page = (
        "<head><title>T</title></head><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One <b>two\n three<br><p>x"
        "<script>var t='</p>'</script><div class=comments><div>Hi</div>me</div><p>End</article><footer>F</footer>"
    )
    assert pages.main_text(page) == "A & B\nOne two three\nx\nEnd"
    assert pages.main_text(None) == pages.main_text("<nav>a</nav>") == ""


def test_main_text_keeps_elements_whose_names_only_mention_other_parts():
    for names in ("class='has-sidebar'", "id=related-work", "class='header-image wide'", "data-role='search'", "class='comments-open'"):
        assert pages.main_text(f"<div {names}><article><p {names}>Text</p></article></div>") == "Text"
    for names in ("class='wide site-sidebar'", "id=relatedPosts", "class=\"comment-list\"", "role=search", "id='comment-17'"):
        assert pages.main_text(f"<main><p>Text</p><div {names}>Other</div></main>") == "Text"
    comment = "<article class='comment even'><p>I agree</p></article>"
    assert pages.main_text(f"<article><p>Text</p>{comment}</article>{comment}") == "Text"


def test_lists_of_links_in_an_article_are_left_out_but_single_links_stay():
    links = "".join(f"<li><a href='/{k}'>Part {k}</a></li>" for k in range(3))
    assert pages.main_text(f"<article><h1><a href=/>Title</a></h1><p>One</p><ul>{links}</ul><p>Two</p></article>") == "Title\nOne\nTwo"
    assert pages.main_text(f"<article><ul>{links}</ul></article>") == "Part 0\nPart 1\nPart 2"


def test_broken_markup_takes_time_in_proportion_to_its_length():
    started = time.process_time()
    for part in ("<a ", "<a='", "<a=\">\"", "<!--", "</", "<script", "<a '>", "<p <b>", "<div class=ad>"):
        pages.main_text("<p>Text</p>" + part * 100_000)
    assert time.process_time() - started < 20
    assert pages.main_text("<p>Text 1 < 2 > 0</p><p title='a > b'>x</p><p title=\">y</p><b") == "Text 1 < 2 > 0\nx\ny"


def test_main_text_without_an_article_element_keeps_all_parts_and_no_link_lists():
    one, two = (" ".join(words(k, 40)) for k in (8, 9))
    menu = "".join(f"<div><a href='/{k}'>Section {k}</a></div>" for k in range(8))
    page = f"<body>{menu}<div><h1>Title</h1><div>{one}</div><aside>Buy</aside><div>{two}</div><div>{one}</div></div>{menu}</body>"
    assert pages.main_text(page) == f"Title\n{one}\n{two}\n{one}"
    plain = "".join(f"<li>Item {k}</li>" for k in range(8))
    assert pages.main_text(f"<ul>{plain}</ul><h1>Title</h1><h2>Part</h2><p>{one}</p>") == f"Title\nPart\n{one}"
    assert pages.main_text("<p>Short page.</p>") == "Short page."


def test_surrogates_are_consistent_distinct_and_of_the_same_format():
    # made-up personal data
    text = "Mail ann.b7@corp.test or +1 (555) 010-2345, 10.1.2.3; Mrs Smith and Mrs Smith, card 4111 1111 1111 1111."
    found, n = surrogates.without_personal_data(text, b"key")
    assert n == 6 and not any(x in found for x in ("ann.b7", "010-2345", "10.1.2.3", "Smith", "4111 1111 1111 1111"))
    one, two = found.split("Mrs ")[1:]
    assert one.split()[0] == two.split(",")[0]
    numbers = [f"{k:03}" for k in range(1000)]
    given = [surrogates.surrogate(b"key", x) for x in numbers]
    assert sorted(given) == numbers and all(a != b for a, b in zip(numbers, given))
    assert surrogates.without_personal_data(None, b"key") == (None, 0)


def test_whole_names_are_replaced_wherever_they_are_mentioned():
    # made-up persons
    text = "Mr John Smith met Mrs. Anna-Lena van der Berg. Smith said that John knew BERG; Mr and Mrs Jones and the berg stay."
    found, n = surrogates.without_personal_data(text, b"key")
    assert not any(x in found for x in ("John", "Smith", "Anna", "Lena", "Berg", "BERG", "Jones"))
    first, last = found.split()[1:3]
    assert f". {last} said that {first} knew " in found and "; Mr and Mrs " in found and found.endswith(" and the berg stay.")
    assert n == 7
    assert "Will" not in surrogates.without_personal_data("Mr Will Smith is here. Will went.", b"key")[0]
    assert surrogates.without_personal_data("The Smith said", b"key") == ("The Smith said", 0)


def test_names_of_every_script_and_after_other_titles_are_replaced():
    # made-up persons
    for text, names in [
        ("Mr 王小明在北京。王小明 left.", ["王", "小", "明"]), ("Mr محمد علي, and علي", ["محمد", "علي"]), ("Mrs Łucja Żak", ["Łuc", "Ża"]), ("Dr मोहन दास", ["मोहन", "दास"]),
        ("Ms Jones met Dr. Brown", ["Jones", "Brown"]), ("Hi, my name is Ada Stone.", ["Ada", "Stone"]), ("Madame Petit", ["Petit"]), ("Frau Ολγα", ["Ολγ"]),
    ]:
        found, n = surrogates.without_personal_data(text, b"key")
        assert n and len(found) == len(text) and not any(x in found for x in names), found
        assert [unicodedata.category(x) for x in found] == [unicodedata.category(x) for x in text]
    for plain in ("Madame la présidente", "The Professor said so", "my name is not known"):
        assert surrogates.without_personal_data(plain, b"key") == (plain, 0)


def test_account_and_security_numbers_and_emails_at_any_domain_are_replaced():
    # made-up numbers and addresses
    found, n = surrogates.without_personal_data("Pay DE89 3704 0044 0532 0130 00 for 078-05-1120, ann@пример.test", b"key")
    assert n == 3 and not any(x in found for x in ("3704 0044", "078-05-1120", "ann", "пример"))
    account = re.search("DE[0-9 ]+[0-9]", found)[0].replace(" ", "")
    assert len(account) == 22 and int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1


def test_very_long_words_take_time_in_proportion_to_their_length():
    started = time.process_time()
    for text in ("a" * 200_000, "1" * 200_000, "a." * 100_000, "AB12 " * 40_000, "Mr A" + "b" * 100_000):
        surrogates.without_personal_data(text, b"key")
    assert time.process_time() - started < 30


def test_phone_numbers_and_secrets_of_common_formats_are_replaced():
    # made-up numbers and credentials
    for text, kept in [
        ("555-123-4567", ""), ("1-800-555-0199", ""), ("030 1234567", ""), ("AKIA" + "ABCDEFGH12345678", "AKIA"), ("ghp_" + "aB3" * 12, "ghp_"),
        ("password = hunter2hunter", "password = "), ('"api_key": "zx81-48k-ram"', '"api_key": "'),
    ]:
        found, n = surrogates.without_personal_data(f"Use {text} now", b"key")
        assert n == 1 and text not in found and found.startswith(f"Use {kept}") and found.endswith(" now") and len(found) == len(text) + 8
    plain = "On 2024-05-06 the password: none, 12 of 300 items"
    assert surrogates.without_personal_data(plain, b"key") == (plain, 0)
