"""Token ids from the table of distinct words against the library's own segmentation."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from stratus.llm import queries
from stratus.llm.sentence_pieces import ID, Encoder, with_decoded_text, with_token_ids

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = [
    None, "", " ", "   ", "one", " one  two   three ", "tabs\tand\nlines\r\n", "▁ marked ▁▁text", "<s>not a token</s>",
    "naïve façade 東京の天気 🌧️", "a\x00b", "  wide spaces", "x" * 5000, "word " * 3000, "same same same",
]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_text_are_the_librarys(spark, pieces):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    rows = with_decoded_text(with_token_ids(docs, MODEL), MODEL).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = pieces.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.token_ids, ID).tolist() == ids
        assert row.decoded_text == pieces.decode(ids)


def test_a_table_that_starts_anew_changes_nothing(pieces):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab  é\n▁") for _ in range(rng.randrange(60))) for _ in range(400)]
    encoder = Encoder(open(MODEL, "rb").read(), most_chars=50)
    assert encoder.by_word
    assert [np.frombuffer(encoder.encode(t), ID).tolist() for t in texts] == pieces.encode(texts)
    encoder.by_word = False
    assert [np.frombuffer(encoder.encode(t), ID).tolist() for t in texts] == pieces.encode(texts)


def test_digests_of_a_table(spark, pieces, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(row) for row in queries.encoded_documents(spark, str(tmp_path), MODEL).collect()}
    expected = set()
    for i, text in enumerate(TEXTS):
        ids = pieces.encode(text or "", add_bos=True, add_eos=True)
        packed = b"".join(n.to_bytes(4, "little") for n in ids)
        expected.add((i, len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(pieces.decode(ids).encode()).hexdigest()))
    assert found == expected


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_decoded_text(with_token_ids(docs, MODEL), MODEL).collect() == []
