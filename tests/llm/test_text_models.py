"""Chat formatting, page text, nearest neighbours and the language model on rows made up for the test."""

from __future__ import annotations

import math
import random
import tempfile
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm import chat, extraction, language_model, neighbours
from stratus.llm.text import hash_words


def test_conversations_read_back(spark):
    # Invented turns, some of which look like the template's own markers.
    texts = ["hello", "", None, "[INST] a [/INST]", r"</s>[\INST] <s>", r"[\\/ROLE]x", "line\nbreak", "[[INST]", "[/INST", "é漢 </s"]
    roles = ["user", "assistant", "system", None, "tool", "[ROLE]"]
    rows = [(c, t, roles[(c + t) % 6], texts[(3 * c + t) % 10], 1) for c in range(12) for t in range(8)]
    rows += [(50, None, "user", "first", 1), (50, 0, "user", "again", 1), (50, 0, "user", "again", 1)]
    said = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in chat.format_conversations(said).select("*", chat.parse(F.col("formatted")).alias("turns")).collect()}
    expected = defaultdict(list)
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        expected[c].append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == expected
    for c, r in got.items():
        assert "".join(s.text for s in r.segments) == r.formatted
        assert sum(s.loss for s in r.segments) == sum(role == "assistant" for role, _ in expected[c])
    assert chat.format_conversations(said.limit(0)).count() == 0


PAGES = [
    ("<header class=site><h1>Site</h1></header><div class='cookie-notice'>We use cookies</div><main><article><header><h1>Title</h1></header>"
     "<p>One <a href=x>link</a> and t<b>ex</b>t &amp; more.</p><div class=advert>Buy</div><ul><li>a<li>b</ul><aside>Side</aside></article>"
     "<section id=comments><article class=comment><p>A reader says many words here</p></article></section></main><footer>(c)</footer>", "Title One link and text & more. a b"),
    ("<body class='has-sidebar'><div id=nav><a href=1>One</a> <a href=2>Two</a></div><div><h2>Plain page</h2><p>No article\n element.</p>short<p>The end.</p></div>"
     "<form><p>Sign up now</p></form><script>var t='<p>x</p>'</script>", "Plain page No article element. short The end."),
    ("plain text only", "plain text only"), ("<p>cut off<p", "cut off"), ("a < b and c > d", "a < b and c > d"), ("<!-- open", ""), ("", ""), (None, ""),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p><object data=f><p>A film of it.</p></object><p>A m<svg class=i><title>Icon</title><path d=z /><text>no</text></svg>ark"
     " <svg/>and <select><option>one<option>two</select>more.</p><template><p>no</p></template></article>", "So x=2 holds. A film of it. A mark and more."),
    *((f"<article><p>First.</p><div>Here <{tag}>no</div><p>Second.</p>{tail}<p>Third.</p></article>", "First. Here Second. Third.") for tag in ("svg", "select", "template") for tail in ("", "<svg>", "<select><option>no")),
    *((f"<article><p>First.</p><{tag}><p>Second.</p></article><p>", "First. Second.") for tag in ("svg", "math", "object", "select")),
    ("<article>" + "<p>word</p>" * 3000, " ".join(["word"] * 3000)),
]


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame([(i, h, "x") for i, (h, _) in enumerate(PAGES)], "page_id int, html string, main_text string")
    got = {r.page_id: r.main_text for r in extraction.with_main_text(pages).collect()}
    assert got == {i: text for i, (_, text) in enumerate(PAGES)}


def test_cut_is_a_minimum_cut():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 8)
        odds = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 2)) for j in range(n) for i in range(j) if rng.random() < 0.5]
        cost = lambda side: sum(max(0, o) if not s else max(0, -o) for o, s in zip(odds, side)) + sum(c for a, b, c in edges if side[a] != side[b])
        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(extraction.content_side(odds, edges)) == pytest.approx(best)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 8)) * rng.uniform(0.5, 2, (600, 1))
    x[100:300] = x[100]
    rows = [(i, [float(v) for v in x[i]], "x") for i in range(600)] + [(7, [float(v) for v in x[7]], "x")]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [1.0] * 7 + [float("nan")]), (1060, [1.0] * 7 + [None]), (1080, [1.0, 2.0]), (1100, [])]
    vectors = spark.createDataFrame(rows + [(i, v, "x") for i, v in odd], "vec_id long, embedding array<double>, rank string")
    expected = {}
    for q in range(0, 600, 20):
        scores = x @ x[q]
        expected[q] = sorted((i for i in range(600) if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]
    exact = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 10).collect()
    found = defaultdict(list)
    for r in sorted(exact, key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(float(x[r.vec_id] @ x[r.query_id]))
    assert found == expected
    many = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 10, list_rows=20, piece_rows=15).collect()
    assert sum(r.vec_id in expected[r.query_id] for r in many) >= 0.9 * 300
    assert neighbours.nearest(vectors.where("vec_id >= 1000"), F.lit(True)).count() == 0
    assert neighbours.nearest(vectors.where("vec_id in (1, 2, 3)"), F.lit(True)).count() == 6


def test_words_are_hashed_in_little_memory():
    texts = pa.array([None, "", " ", *(f"number {i} Repeated " * 500 for i in range(900)), "longer " * 200_000, "", "end"])
    tracemalloc.start()
    hashes, begins = hash_words(texts, lower=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * texts.nbytes
    for row in (0, 1, 2, 3, 450, 902, 903, 904, 905):
        alone, _ = hash_words(texts[row : row + 1] if row % 2 else pa.array([texts[row].as_py()], pa.string()), lower=True)
        assert hashes[begins[row] : begins[row + 1]].tolist() == alone.tolist()
    assert len(begins) == len(texts) + 1 and begins[-1] == len(hashes) == 900 * 1500 + 200_001


def test_monotone_list_holds_its_values():
    for values in ([], [0], [5, 5, 9], sorted(random.Random(1).choices(range(10**9), k=500))):
        assert language_model.MonotoneList(np.array(values, np.int64), tempfile.TemporaryFile()).values().tolist() == values


@pytest.mark.parametrize("part_bytes", [1 << 20, 4000])
def test_language_model_scores(spark, part_bytes):
    rng = random.Random(6)
    line = "The same notice stands under every page of this site"
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(0, 40))) + "\n" + line for _ in range(150)]
    texts += [None, "", " \t", "one", "hot " * 3000]
    docs = spark.createDataFrame([(i, t, i % 5 > 0, 1.0) for i, t in enumerate(texts)], "doc_id long, text string, taught boolean, score double")
    got = {r.doc_id: r for r in language_model.score(docs, F.col("taught"), part_bytes).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    assert got.keys() == tokens.keys()
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score <= 1e-9
    held = [got[i] for i in range(0, 150, 5)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert language_model.score(docs.limit(0), F.col("taught")).count() == 0


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_pairs_after_a_frequent_word_count_all_texts(spark, part_bytes):
    rows = [(5 * j + k, f"b{j} hot w{j}", True) for j in range(40) for k in range(5)] + [(1000 + j, f"q{j} hot w{j}", False) for j in range(40)]
    docs = spark.createDataFrame([*rows, (2000, "q hot new", False)], "doc_id long, text string, taught boolean")
    got = {r.doc_id: r.score for r in language_model.score(docs, F.col("taught"), part_bytes).collect()}
    alone = lambda times: math.log10((times + 0.1) / (800 + 0.1 * 83))
    for j in range(40):
        assert got[1000 + j] == pytest.approx(alone(0) + alone(200) + math.log10(4.9 / 200) + math.log10(4.9 / 5), abs=0.001)
    assert got[2000] == pytest.approx(alone(0) + alone(200) + math.log10(0.1 * 40 / 200) + alone(0) + alone(200), abs=0.001)


def test_equally_near_vectors_come_by_id(spark):
    rng = np.random.default_rng(3)
    x = np.unique(rng.integers(0, 2, (3000, 12)), axis=0).astype(float)[1:]
    rng.shuffle(x)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, 20).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in range(0, len(x), 50):
        scores = x @ x[q]
        assert got[q] == [(i, scores[i]) for i in sorted(set(range(len(x))) - {q}, key=lambda i: (-scores[i], i))[:20]]


ARTICLE = "<article class='{}'><h1>Title</h1><p>One paragraph of an article that goes on for a while.</p><p>And its end.</p></article>"
TOLD = "Title One paragraph of an article that goes on for a while. And its end."


@pytest.mark.parametrize(
    "html",
    [f"<form id=page>{'<nav>Menu</nav>'}{ARTICLE.format('')}<footer>Foot</footer></form>", f"<div class='content-sidebar-wrap'>{ARTICLE.format('')}<div class=sidebar>Side</div></div>"]
    + [ARTICLE.format(f"post {name}") for name in ("category-social", "category-search", "category-reply", "tag-search")]
    + [f"{ARTICLE.format('')}<form class=signup><p>Leave your address here</p></form><div class='site-footer'>Foot</div>"],
)
def test_articles_survive_what_is_around_them(html):
    assert extraction.main_text(html) == TOLD


def test_the_cut_decides_lines_that_could_be_either():
    link, prose = "<p><a href=x>The whole schedule is here</a></p>", "<p>A sentence of plain prose that nobody would take for a menu.</p>"
    odds = [block.odds for block in extraction.blocks(f"<div>{prose}{link}{prose}</div>")]
    assert odds[1] < 0 < odds[0]
    assert "schedule" in extraction.main_text(f"<div>{prose}{link}{prose}</div>")
    assert "schedule" not in extraction.main_text(f"<div>{link * 5}</div><div>{prose}</div>")


def test_pairs_after_frequent_words_are_answered_together(spark, monkeypatch):
    # Texts made up for the test: every second word is the same, the others are drawn at random.
    draw, work = random.Random(3), language_model.new_work_dir(spark, "t-model")
    monkeypatch.setattr(language_model, "new_work_dir", lambda *_: work)
    texts = [" ".join(f"the w{draw.randrange(300)}" for _ in range(2000)) for _ in range(8)]
    docs = spark.createDataFrame([(i, t, i > 1) for i, t in enumerate(texts)], "doc_id long, text string, taught boolean")
    language_model.score(docs, F.col("taught"), 20_000)
    parts = sum(map(len, texts)) // 20_000 + 1
    assert 0 < spark.read.parquet(f"{work}/answers").where("word is null").count() <= parts * len(texts)
