"""Removal of long passages that repeat, within a document or across documents.

Every window of a fixed number of words gets a Rabin-Karp hash. The hashes are dealt out by value,
so that equal windows meet in one task, which keeps the earliest and reports the others. The
windows reported for a document merge into maximal intervals of words to remove.

Windows travel in packed arrays, one row per slice of text and range of hashes. A window repeated
inside a slice is reported there and only its earliest place is sent on, so a passage shared by a
third of all documents costs one window per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from stratus.llm.text import hash_words, pack, pieces, text_slices, unpack, window_hashes

_SENT = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("hashes", "places", "repeats", "docs", "begins"))])
_REMOVED = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary())])


def _parts(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _cuts(sorted_parts: np.ndarray, parts: int) -> np.ndarray:
    return np.searchsorted(sorted_parts, np.arange(parts + 1))


def _windows(batches: Iterator[pa.RecordBatch], width: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Hash the windows of slices of text and deal them out by ranges of hashes."""
    for batch in text_slices(batches):
        batch = batch.sort_by("doc_id")
        docs = np.asarray(batch.column("doc_id"))
        words, begins = hash_words(batch.column("text"))
        counts = np.maximum(np.diff(begins) - width + 1, 0)
        places = np.arange(counts.sum()) + np.repeat(begins[:-1] - np.cumsum(counts) + counts, counts)
        hashes = window_hashes(words, places, width)
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        again = np.zeros(len(places), bool)
        again[order[1:]] = ranked[1:] == ranked[:-1]
        later = np.flatnonzero(again)
        first = order[np.searchsorted(ranked, hashes[later])]
        row, first_row = (np.searchsorted(begins, places[w], side="right") - 1 for w in (later, first))
        again[later[(docs[row] == docs[first_row]) & (places[later] - begins[row] == places[first] - begins[first_row])]] = False
        part = _parts(hashes, parts)
        order = np.lexsort((again, part)) if again.any() else np.argsort(part, kind="stable")
        cuts, fresh = _cuts(part[order], parts), ~again[order]
        rows = []
        for k in np.flatnonzero(np.diff(cuts)):
            mine = order[cuts[k] : cuts[k + 1]]
            n = int(fresh[cuts[k] : cuts[k + 1]].sum())
            at = places[mine]
            seen = np.unique(np.searchsorted(begins, at, side="right") - 1)
            rows.append((
                int(k), pack(hashes[mine[:n]]), pack(np.diff(at[:n].astype(np.uint32), prepend=np.uint32(0))),
                pack(np.diff(at[n:].astype(np.uint32), prepend=np.uint32(0))), pack(np.diff(docs[seen], prepend=0)),
                pack(np.diff(begins[seen].astype(np.uint32), prepend=np.uint32(0))),
            ))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _SENT.types, strict=True)], schema=_SENT)


def _later(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Of each window hash, report every place but the earliest; rows arrive part by part."""

    def judge(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        hashes, docs, starts, gone = [], [], [], []
        for r in rows:
            ids, begins = np.cumsum(unpack(r["docs"], np.int64)), np.cumsum(unpack(r["begins"], np.uint32), dtype=np.uint32)
            for column, found in (("places", False), ("repeats", True)):
                at = np.cumsum(unpack(r[column], np.uint32), dtype=np.uint32)
                owner = np.searchsorted(begins, at, side="right") - 1
                docs.append(ids[owner])
                starts.append(at - begins[owner])
                gone.append(np.full(len(at), found))
                hashes.append(np.zeros(len(at), np.uint64) if found else unpack(r["hashes"], np.uint64))
        hashes, docs, starts, gone = map(np.concatenate, (hashes, docs, starts, gone))
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        shared = np.zeros(len(order), bool)
        shared[1:] |= same
        shared[:-1] |= same
        shared = order[shared & ~gone[order]]
        shared = shared[np.lexsort((starts[shared], docs[shared], hashes[shared]))]
        first = shared[np.searchsorted(hashes[shared], hashes[shared])]
        gone[shared[(docs[shared] != docs[first]) | (starts[shared] != starts[first])]] = True
        docs, starts = docs[gone], starts[gone]
        bucket = _bucket(docs, buckets)
        order = np.lexsort((starts, docs, bucket))
        cuts = _cuts(bucket[order], buckets)
        out = [(int(k), pack(np.diff(docs[m], prepend=0)), pack(starts[m])) for k in np.flatnonzero(np.diff(cuts)) for m in (order[cuts[k] : cuts[k + 1]],)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), _REMOVED.types, strict=True)], schema=_REMOVED)

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row["part"] != held[-1]["part"]:
                yield from judge(held)
                held = []
            held.append(row)
    if held:
        yield from judge(held)


def _bucket(docs: np.ndarray, buckets: int) -> np.ndarray:
    return docs % 2147483647 * 48271 % 2147483647 % buckets


def _cut(texts: pa.Table, removed: pa.Table, width: int) -> pa.Table:
    """Drop the covered words of each text of one bucket."""
    docs = [np.cumsum(unpack(d.as_py(), np.int64)) for d in removed.column("docs")]
    starts = [unpack(s.as_py(), np.uint32) for s in removed.column("starts")]
    docs, starts = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (docs, starts))
    order = np.argsort(docs, kind="stable")
    docs, starts = docs[order], starts[order]
    totals, gone, kept = [], [], []
    for doc, text in zip(pc.struct_field(texts.column("rest"), "doc_id").to_pylist(), texts.column("text"), strict=True):
        text = text.as_py()
        words = (text or "").encode().split()
        at = starts[np.searchsorted(docs, doc) : np.searchsorted(docs, doc, side="right")]
        if len(at):
            covered = np.zeros(len(words) + 1, np.int64)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + width, -1)
            keep = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
            kept.append(b" ".join([words[i] for i in keep]).decode())
            gone.append(len(words) - len(keep))
        else:
            kept.append(text)
            gone.append(0)
        totals.append(len(words))
    return pa.table({"rest": texts.column("rest"), "text": pa.array(kept, pa.string()), "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(gone, pa.int64())})


def remove_repeats(docs: DataFrame, width: int = 20, part_bytes: int = 6 << 20) -> DataFrame:
    """The rows of ``docs`` with repeated passages removed from ``text``, and ``n_words, n_removed``.

    A word goes if a window of ``width`` words covers it whose words also start earlier: in a
    document of smaller ``doc_id``, or further up in the same one. Windows are judged on the texts
    as given. A text that loses words has the others joined by one space; any other stays as it is,
    NULL included. Rows that repeat a ``doc_id`` count as one document, so they don't remove each
    other; rows without a ``doc_id`` are left out. Other columns pass through, but for earlier
    ones named ``n_words`` or ``n_removed``. ``part_bytes`` is the text whose windows one task
    compares at a time.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    parts = pieces(texts, part_bytes)
    sent = texts.mapInArrow(lambda b: _windows(b, width, parts), "part int, hashes binary, places binary, repeats binary, docs binary, begins binary")
    removed = sent.repartition(parts, "part").sortWithinPartitions("part").mapInArrow(lambda b: _later(b, parts), "part int, docs binary, starts binary")

    bucket = F.expr(f"cast(pmod(doc_id, 2147483647) * 48271 % 2147483647 % {parts} as int)")
    rest = F.struct(*(c for c in docs.columns if c not in ("text", "n_words", "n_removed")))
    whole = docs.where("doc_id is not null").select(bucket.alias("part"), "text", rest.alias("rest"))
    result = StructType().add(whole.schema["rest"]).add("text", StringType()).add("n_words", LongType()).add("n_removed", LongType())
    cut = whole.groupBy("part").cogroup(removed.groupBy("part")).applyInArrow(lambda a, b: _cut(a, b, width), result)
    return cut.select("rest.*", "text", "n_words", "n_removed")
