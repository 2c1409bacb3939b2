"""The named corpus queries and the pipeline's stages over small tables made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from stratus import settings
from stratus.llm import queries as Q

EN = "the river town house and old mill with water under a bridge then people walked home before evening".split()
DE = "der Fluss Stadt Haus und alte Mühle mit Wasser unter einer Brücke dann gingen Leute heim vor Abend".split()
PASSAGE = " ".join(f"shared{i}" for i in range(60))
ITEM = "Which of these towns was built first above the great northern lake? The answer is Quorn."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    say = lambda words, n: " ".join(rng.choice(words) + rng.choice(["", "", "s", "en"]) for _ in range(n))
    texts = [(i, say(EN if i % 3 else DE, rng.randint(30, 90)), "en" if i % 3 else "de") for i in range(150)]
    texts += [(200 + i, f"{say(EN, 40)} {PASSAGE} {say(EN, 40)}", "en") for i in range(4)]
    texts += [(300 + i, texts[10][1], "en") for i in range(5)] + [(400, f"{say(EN, 50)} {ITEM} {say(EN, 50)}", "en")]
    texts += [(500, None, "en"), (501, "", None), (502, " \n\t", "de"), (503, "7 ½ --", None), (504, "word", None)]
    return [(i, text, lang, ["web", "books", None][i % 3]) for i, text, lang in texts]


@pytest.fixture(scope="module")
def tables(spark, rows):
    folder = settings.new_work_dir(spark, "t-corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn(
        "n_chars", F.length("text").cast("long")
    ).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i, *_ in rows[:120]], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(df):
    found = df.collect()
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: r for r in found}


def held_out(doc, folds, which):
    return zlib.crc32(str(doc).encode()) % folds == which


def test_scores_and_languages_cover_every_document(spark, tables, rows):
    scored, named, modelled = (by_id(query(spark, tables)) for query in (Q.quality_scores, Q.document_languages, Q.language_model_scores))
    words = {i: (text or "").lower().split() for i, text, *_ in rows}
    assert scored.keys() == named.keys() == modelled.keys() == {i for i, *_ in rows}
    for i, text, lang, _ in rows:
        assert scored[i].held_out == held_out(i, 5, 0) and named[i].held_out == held_out(i, 3, 1) and modelled[i].held_out == held_out(i, 10, 0)
        assert 0 <= scored[i].score <= 1 and scored[i].predicted == (scored[i].score >= 0.3)
        assert named[i].lang_pred == ("und" if not any(map(str.isalpha, text or "")) else lang or named[i].lang_pred)
        assert modelled[i].n_tokens == len(words[i]) + 1
    assert {r.train_tokens for r in modelled.values()} == {sum(r.n_tokens for r in modelled.values() if not r.held_out)}


def test_repeated_passages_and_their_digest(spark, tables, rows):
    seen, got = {}, by_id(Q.repeated_passages(spark, tables))
    for i, text, *_ in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - 19):
            if seen.setdefault(tuple(words[start : start + 20]), (i, start)) != (i, start):
                gone.update(range(start, start + 20))
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert got[201].n_removed == 60 and got[304].n_removed == got[304].n_words


def test_fingerprints_and_groups(spark, tables, rows):
    prints, got = {}, by_id(Q.near_duplicate_groups(spark, tables))
    for i, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    near = defaultdict(set)
    for a, b in ((a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3):
        near[a].add(b)
    for i in prints:
        reached, open_ = {i}, [i]
        while open_:
            new = near[open_.pop()] - reached
            reached |= new
            open_ += new
        assert (got[i].fingerprint, got[i].component_id) == (f"{prints[i]:016x}", min(reached))


def test_leaks_and_mixture(spark, tables, rows):
    assert [tuple(r) for r in Q.benchmark_leaks(spark, tables).collect()] == [(400, 7)]
    mixed = by_id(Q.source_mixture(spark, tables))
    assert all(mixed[i].size == len((text or "").split()) and mixed[i].taken <= 3 * mixed[i].size for i, text, *_ in rows)


def test_each_stage_keeps_clean_documents(spark, tables, rows):
    docs = Q.read(spark, tables, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tables)
        assert result.columns[: len(docs.columns)] == docs.columns or name == "mixing"
        kept[name] = by_id(result)
    everyone = {i for i, *_ in rows}
    assert everyone - kept["language"].keys() == {500, 501, 502, 503}
    # Texts without words are alike; the first of them stays.
    assert everyone - kept["near_duplicates"].keys() == {*range(300, 305), 501, 502}
    assert everyone - kept["decontamination"].keys() == {400}
    cut = kept["repeated_passages"]
    assert PASSAGE in cut[200].text and all("shared" not in cut[i].text for i in (201, 202, 203)) and not cut.keys() & set(range(300, 305))
    assert all(r.taken > 0 for r in kept["mixing"].values())


def test_the_pipeline_applies_all_stages(spark, tables):
    got = by_id(corpus_pipeline.run(spark, tables))
    assert not got.keys() & {*range(300, 305), 400, 500, 501, 502, 503}
    assert all("shared" not in r.text for i, r in got.items() if i in (201, 202, 203))
