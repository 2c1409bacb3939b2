"""Encoding texts to SentencePiece token ids and back, with a table of distinct words.

SentencePiece marks the spaces of a text before it segments it. Where no piece has a marker after
another character, no piece reaches from one marked word into the next, so a text's ids are the ids
of its marked words in order. Each distinct word is then segmented once and looked up afterwards,
which is most of the work saved, since few distinct words make up most of any text.

Token ids are kept packed, as little-endian unsigned 32-bit integers in a binary column: the form in
which trainers read them, and a third of the size of an array of boxed integers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")

ID = np.dtype("<u4")


class Encoder:
    """Encodes texts by looking up the ids of their marked words.

    The table grows with the words met and starts anew beyond ``most_chars`` characters of words,
    so memory stays bounded and every word is still segmented. Models whose pieces can cross a
    marker, or that squeeze or drop spaces, have every text segmented as a whole instead.
    """

    def __init__(self, model: bytes, most_chars: int = 4 << 20) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.most_chars, self.chars = most_chars, 0
        self.table: dict[str, bytes] = {}
        vocabulary = map(self.pieces.id_to_piece, range(self.pieces.vocab_size()))
        crossing = any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in vocabulary)
        self.by_word = (
            not crossing
            and self.pieces.piece_to_id(MARKER) != self.pieces.unk_id()
            and self.pieces.normalize("a  b ") == f"{MARKER}a{MARKER * 2}b{MARKER}"
        )

    def _learn(self, words: list[str]) -> None:
        """Segment words. The library puts a marker before what it is given, so the first one is left out."""
        self.chars += sum(map(len, words))
        for word, ids in zip(words, self.pieces.encode([word[1:] for word in words], num_threads=1)):
            self.table[word] = np.array(ids or [self.pieces.piece_to_id(MARKER)], ID).tobytes()

    def encode(self, text: str) -> bytes:
        """The packed ids of one text, without begin and end."""
        if not self.by_word:
            return np.array(self.pieces.encode(text), ID).tobytes()
        words = MARKED_WORD.findall(self.pieces.normalize(text))
        distinct = set(words)
        new = distinct.difference(self.table)
        if self.chars + sum(map(len, new)) > self.most_chars:
            self.table.clear()
            self.chars, new = 0, distinct
        if new:
            self._learn(list(new))
        return b"".join(map(self.table.__getitem__, words))


def with_token_ids(docs: DataFrame, model_path: str | Path, begin: bool = True, end: bool = True) -> DataFrame:
    """Add ``token_ids``: the ids of every whole ``text``, packed in a binary column.

    The ids are those that the library gives for the text with the BPE model at ``model_path``,
    without sampling; ``begin`` and ``end`` add the model's ids for these. NULL and empty texts have
    no other ids. An earlier column ``token_ids`` is replaced; other columns pass through.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("binary")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        first = np.array([encoder.pieces.bos_id()] * begin, ID).tobytes()
        last = np.array([encoder.pieces.eos_id()] * end, ID).tobytes()
        for texts in parts:
            yield pa.array([first + encoder.encode(text.as_py() or "") + last for text in texts], pa.binary())

    return docs.withColumn("token_ids", encode("text"))


def with_decoded_text(docs: DataFrame, model_path: str | Path) -> DataFrame:
    """Add ``decoded_text``: what the library reads from the packed ``token_ids``; NULL ids give NULL.

    An earlier column ``decoded_text`` is replaced; other columns pass through.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for rows in parts:
            packed = (row.as_py() for row in rows)
            yield pa.array([None if ids is None else pieces.decode(np.frombuffer(ids, ID).tolist()) for ids in packed], pa.string())

    return docs.withColumn("decoded_text", decode("token_ids"))


def token_count(token_ids: Column | str) -> Column:
    """How many ids a packed binary column holds."""
    return (F.octet_length(token_ids) / ID.itemsize).cast("long")
