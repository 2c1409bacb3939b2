"""Texts rearranged for filling in their middle: against a plain version, and back again."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from stratus.llm import queries
from stratus.llm.fill_in_middle import WaveletMatrix, fill_in_middle, restored

UNITS = {"line": r"[^\n]*\n|[^\n]+", "word": r"[^\s]*\s|[^\s]+"}

TEXTS = [
    None, "", "\n", "\n\n\n", "one line", "two\nlines", "ends\nwith a break\n", "é東🌧\n" * 7 + "tail é", " \t words  and\nlines ",
    "holds <S> already", "<<P", "nearly <S\n", ">\nS>\n", "long " * 20_000 + "\n" + "x" * 100_000, "same", "same",
]


def rearranged(key, text, unit="line"):
    """What should come of a text, by cutting it with a regular expression."""
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    one, other, _, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if order % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_wavelet_matrix_counts_every_symbol():
    symbols = np.random.default_rng(3).integers(0, 4, 1001).astype(np.uint8)
    ends = np.arange(1002)
    matrix = WaveletMatrix(symbols, 2)
    for symbol in range(4):
        assert matrix.rank(symbol, ends).tolist() == [0, *np.cumsum(symbols == symbol)]


@pytest.mark.parametrize("unit", ["line", "word"])
def test_rearranged_as_by_hand_and_restored(spark, unit):
    rng = random.Random(11)
    texts = TEXTS + ["".join(rng.choice("ab \né") for _ in range(rng.randrange(40))) for _ in range(200)]
    docs = spark.createDataFrame([(i or None, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, fim_form string")
    done = fill_in_middle(docs, unit=unit).withColumn("back", restored("fim_text", "fim_form")).collect()
    assert len(done) == len(texts)
    for row in done:
        assert (row.fim_units, row.fim_form, row.fim_prefix_chars, row.fim_middle_chars, row.fim_text) == rearranged(row.doc_id, row.text, unit)
        assert row.back == (row.text or "")
    assert {row.fim_form for row in done} == {"plain", "psm", "spm"}


def test_share_of_rearranged_texts(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "'a b' AS text")
    forms = [row.fim_form for row in fill_in_middle(docs, unit="word", percent=30, suffix_first_percent=0).collect()]
    assert set(forms) == {"plain", "psm"} and 500 < forms.count("psm") < 700


def test_markers_that_could_be_misread_are_refused(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "'a' AS text")
    for markers in [("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("", "<S>", "<M>"), ("x<", "<S>", "<M>")]:
        with pytest.raises(ValueError):
            fill_in_middle(docs, markers=markers)


def test_digests_of_a_table(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(row) for row in queries.fill_in_middle_texts(spark, str(tmp_path)).collect()}
    expected = set()
    for i, text in enumerate(TEXTS):
        *facts, output = rearranged(i, text)
        expected.add((i, *facts, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text or ""))))
    assert found == expected
