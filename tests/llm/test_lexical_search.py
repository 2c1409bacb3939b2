"""The ball-tree ranking against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from stratus.llm import queries
from stratus.llm.lexical_search import BallTree, Ranking, Vectors, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k=20):
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    expected = []
    for item, text in items:
        scores = []
        for i, held in counts:
            m = 75 + 25 * held.total() * n // total if total else 0
            score = 0
            for t in filter(held.__contains__, terms(text)):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += w * (1_000_000_000 * held[t] // (1000 * held[t] + 12 * m))
            if score > 0:
                scores.append((-score, i))
        expected += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(expected)


def invented(rng, n, longest):
    words = [f"w{i}" for i in range(300)] + ["Été", "東京", "x9"]
    return [" ".join(rng.choice(words[: rng.choice([5, 50, 303])]) for _ in range(rng.randrange(longest))) for _ in range(n)]


def test_ranking_equals_brute_force(spark, tmp_path):
    rng = random.Random(2)
    texts = invented(rng, 700, 60) + ["w1 W2, w3!"] * 40 + [None, "", "?!", "w7 " * 30_000, "[w1]@w2`w3{w4}"]
    docs = list(enumerate(texts))
    items = list(enumerate(invented(rng, 25, 12) + ["w1 w1 w2", None, "", "unheardof"]))
    spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = queries.benchmark_rankings(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == ranked(docs, items)


def test_blocks_of_items_give_the_same_ranking(spark):
    rng = random.Random(4)
    docs, items = list(enumerate(invented(rng, 80, 30))), list(enumerate(invented(rng, 9, 9)))
    asked = spark.createDataFrame(items + items[:3] + [(None, "w1")], "item_id long, text string")
    found = rank_documents(spark.createDataFrame(docs + [(None, "w1 w2")], "doc_id long, text string"), asked, k=3, block_bytes=60)
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, k=3)


def test_texts_of_one_item_are_asked_together(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a b"), (4, "c"), (5, "c")], "doc_id long, text string")
    found = rank_documents(docs, spark.createDataFrame([(1, "a"), (1, "b")], "item_id long, text string"))
    assert [row.doc_id for row in found.orderBy("rank").collect()] == [3, 1, 2]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


def test_a_search_opens_few_balls_of_clustered_vectors():
    rng = np.random.default_rng(1)
    group = np.repeat(np.arange(64), 64)
    terms = np.stack([group * 2, group * 2 + 1], 1).ravel()
    values = rng.integers(900, 1000, len(terms))
    tree = BallTree(Vectors(np.arange(len(group)), np.arange(len(group) + 1) * 2, terms, values), 128, leaf=16)
    query = np.zeros(128, np.int64)
    query[[20, 21]] = 1
    scores = values.reshape(-1, 2) @ [1, 1] * (group == 10)
    opened = []

    class Counting(Ranking):
        def add(self, ids, scores):
            opened.append(len(ids))
            super().add(ids, scores)

    best = Counting(5)
    tree.search(query, tree.bounds(query[None].astype(float))[0], best)
    assert best.ids.tolist() == np.lexsort((np.arange(len(scores)), -scores))[:5].tolist()
    assert sum(opened) < len(group) / 4
