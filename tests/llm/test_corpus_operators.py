"""Text operators against brute force over rows made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm import decontamination, language_id, mixing, quality, repeats
from stratus.llm.text import word_count

ODD = [None, "", " \t\n", "7 -- 9", "word", "x" * 70_000, "Ünï code and\x0bmore"]


def _brute_repeats(rows, width):
    seen, result = {}, {}
    texts = {i: (t or "").replace("\x0b", " ").encode().split() for i, t in rows}
    for doc in sorted(texts):
        words = texts[doc]
        gone = set()
        for s in range(len(words) - width + 1):
            window = tuple(words[s : s + width])
            if seen.setdefault(window, (doc, s)) != (doc, s):
                gone |= set(range(s, s + width))
        result[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return result


@pytest.mark.parametrize("part_bytes", [1 << 20, 600])
def test_repeated_windows_match_brute_force(spark, part_bytes):
    rng = random.Random(3)
    shared = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(30)] for _ in range(3)]
    rows = list(enumerate(ODD))
    for i in range(60):
        words = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(0, 40))]
        rows.append((200 - i, " ".join(words + rng.choice(shared)[: rng.randint(1, 30)] + words * rng.randint(0, 2))))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, part int").repartition(5)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, 8, part_bytes).collect()}
    expected = _brute_repeats(rows, 8)
    assert got.keys() == expected.keys()
    for i, (n, gone, kept) in expected.items():
        assert (got[i].n_words, got[i].n_removed) == (n, gone)
        assert " ".join((got[i].text or "").encode().replace(b"\x0b", b" ").decode().split(" ")).encode().split() == kept.encode().split()


def test_repeats_of_an_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_keep_other_columns_and_repeated_rows(spark):
    passage = "one two three four five"
    docs = spark.createDataFrame(
        [(1, "a", passage, 7, 10), (2, None, f"new {passage}", 7, 20), (2, None, f"new {passage}", 7, 20), (None, "b", passage, 7, 30)],
        "doc_id long, rest string, text string, n_words int, part int",
    )
    got = repeats.remove_repeats(docs, 5)
    assert got.columns == ["doc_id", "rest", "part", "text", "n_words", "n_removed"]
    assert sorted(map(tuple, got.collect())) == [(1, "a", 10, passage, 5, 0), (2, None, 20, "new", 6, 5), (2, None, 20, "new", 6, 5)]


def test_mix_meets_targets_and_is_repeatable(spark):
    rng = random.Random(1)
    rows = [(i, s, " ".join("w" * rng.randint(1, 40))) for i, s in enumerate(["b"] * 900 + ["a"] * 30 + [None] * 200 + ["é"] * 100)]
    rows += [(5000 + i, "b", t) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix(docs, shard_rows=300).collect()
    assert {r.doc_id: r.taken for r in got} == {r.doc_id: r.taken for r in mixing.mix(docs.repartition(7), shard_rows=300).collect()}
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    for source in ("a", "b", "é", None):
        mine = [r for r in got if r.source == source]
        assert mine[0].source_size == sum(r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= max(20, 0.01 * mine[0].target)
    assert abs(sum({r.source: r.target for r in got}.values()) - sum(r.size for r in got)) < 1e-6
    assert mixing.mix(docs.limit(0)).count() == 0


def test_small_sources_keep_all_their_words_over_many_shards(spark):
    rows = [(i, "large" if i % 2 else "larger", "w " * 2000) for i in range(800)] + [(1000 + i, "small", "a b") for i in range(12)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string"), shard_rows=100).collect()
    assert [r.taken for r in got if r.source == "small"] == [6] * 12
    for source in ("large", "larger"):
        mine = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 20


def test_targets_reshare_the_excess():
    assert mixing.targets([10, 100, 100], [5, 2, 1], 210, 3) == [30.0, 120.0, 60.0]
    assert mixing.apportion([53, 24, 23], [10, 10, 10], 7) == [3, 2, 2]
    assert mixing.apportion([5, 1], [1, 9], 4) == [1, 3]


def test_many_seats_are_apportioned_at_once():
    rng = random.Random(5)
    for _ in range(200):
        votes = [rng.choice([0, rng.random(), rng.random() * 50]) for _ in range(rng.randint(1, 9))]
        most, seats = [rng.randint(0, 40) for _ in votes], rng.randint(0, 150)
        quotients = sorted((-v / (2 * k + 1), i) for i, v in enumerate(votes) if v > 0 for k in range(most[i]))
        assert mixing.apportion(votes, most, seats) == [sum(j == i for _, j in quotients[:seats]) for i in range(len(votes))]
    assert mixing.apportion([3.0, 1.0], [10**13] * 2, 4 * 10**12) == [3 * 10**12, 10**12]


def test_one_row_per_source_reaches_the_driver(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(mixing, "apportion", lambda votes, most, seats, f=mixing.apportion: seen.append(len(votes)) or f(votes, most, seats))
    docs = spark.createDataFrame([(i, "ab"[i % 2], "some words") for i in range(200)], "doc_id long, source string, text string")
    assert mixing.mix(docs, shard_rows=10).count() == 200 and seen == [2]


def test_word_counts(spark):
    docs = spark.createDataFrame([(t,) for t in ODD], "text string")
    assert [r[0] for r in docs.select(word_count(docs.text)).collect()] == [0, 0, 0, 3, 1, 1, 3]


def test_benchmark_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(2)
    items = [(i, " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(15, 60))) + ". The answer is " + str(i)) for i in range(50)]
    noise = lambda n: " ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(n))
    rows = [(i, noise(rng.randint(0, 700)) + "\n" + text.upper().replace(" ", "\t", 3) + " " + noise(300)) for i, text in items]
    rows += [(1000 + i, noise(2000)) for i in range(20)] + [(2000 + i, t) for i, t in enumerate(ODD)]
    rows += [(3000, " ".join(items[7][1].split()[:12])), (3001, items[3][1] + " " + items[9][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*items, (99, None), (None, "x y"), (98, "")], "item_id long, text string")
    for size in (16 << 20, 2000):
        got = {r.doc_id: r.items_found for r in decontamination.with_items_found(docs, bench, size).collect()}
        assert got == {i: [i] if i < 50 else [3, 9] if i == 3001 else [] for i, _ in rows}
    empty = decontamination.with_items_found(docs, bench.limit(0))
    assert empty.where("size(items_found) > 0").count() == 0


def test_language_by_words_then_ngrams(spark):
    train = [("the cat and the dog", "en"), ("that house is with them", "en"), ("der Hund und die Katze", "de"), ("das Haus ist nicht groß", "de"), (None, "en"), ("x", None)]
    model = language_id.fit(spark.createDataFrame(train, "text string, lang string"))
    texts = [*ODD[:4], "The dog", "und nicht", "nichts", "漢字", "thath"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string")
    got = [(r.lang_pred, r.lang_score) for r in language_id.identify(docs, model).orderBy("doc_id").collect()]
    assert [p for p, _ in got] == ["und"] * 4 + ["en", "de", "de", "de", "en"]
    assert all(0 <= s <= 1 for _, s in got) and got[7][1] == 0.5
    nothing = language_id.fit(docs.select("text", docs.text.alias("lang")).limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_quality_separates_classes_and_takes_odd_rows(spark):
    rng = random.Random(4)
    good = [(" ".join(rng.choice(["plain", "words", "of", "a", "text"]) for _ in range(rng.randint(5, 90))) + ".", 1) for _ in range(80)]
    bad = [("$$$ " * rng.randint(5, 90) + "BUY NOW!!!", 0) for _ in range(40)]
    rows = [(i, t, q) for i, (t, q) in enumerate(good + bad + [(t, None) for t in ODD])]
    docs = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    got = quality.score(docs, quality.fit(docs)).collect()
    assert all(0 <= r.quality_score <= 1 for r in got) and len(got) == len(rows)
    assert all((r.quality_score >= 0.3) == bool(r.quality) for r in got if r.quality is not None)
    unfitted = quality.fit(docs.where("quality > 5"))
    assert np.allclose([r.quality_score for r in quality.score(docs, unfitted).collect()], 0.5)


def test_another_answer_is_no_benchmark_leak():
    question = "Which river runs through the old town and then past the mill into the sea?"
    index = decontamination.BenchmarkIndex([(1, f"{question} Danube"), (2, "one two three four five six seven eight nine. Ten.")])
    texts = [f"{question} Danube", f"{question} Thames", f"{question} danubeAnd so on", "one two three four five six seven eight nine. ten.Next", question]
    assert index.search(pa.array(texts)) == [[1], [], [1], [2], []]


def test_number_signs_are_no_letters(spark):
    model = language_id.fit(spark.createDataFrame([("the cat", "en"), ("der Hund", "de")], "text string, lang string"))
    known = language_id.Identifier(model)
    assert known.identify("² ½ 7") == ("und", 0.0) and known.identify("der²")[0] == "de"


def test_copies_are_picked_like_other_rows_and_all_words_are_kept(spark):
    rows = [(i, "copy", "en") for i in range(3000)] + [(i, f"wort{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}", "de") for i in range(3000, 3600)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id"), most_rows=1200)
    assert "copy" in model.words and len(model.words) == 601
