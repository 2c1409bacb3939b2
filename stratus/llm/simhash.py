"""Near-duplicate documents by SimHash, found through deletion-variant signatures.

A 64-bit fingerprint is cut into two halves. Where two fingerprints differ in at most three bits,
one half differs in at most one, so the two share a variant of that half in which one bit is
deleted. Variants are brought together by equality and the full distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.settings import checkpoint_root

MOST_BITS = 3
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of one whole text, over its lower-cased word shingles with repeats.

    A text of fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    counts = sum(
        np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for i in range(0, len(hashes), 65536)
    )
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Columns ``doc_id, fingerprint`` (the 64 bits as a long) of every document."""

    @F.pandas_udf("long")
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", measure("text").alias("fingerprint"))


def link_group(prints: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one group as far as steps of three bits reach.

    Members found are taken out of the search, so there is at most one link per member.
    """
    links, waiting, queue = [], np.arange(1, len(prints)), [0]
    while len(waiting):
        if not queue:
            queue, waiting = [int(waiting[0])], waiting[1:]
        at = queue.pop()
        near = np.bitwise_count(prints[waiting] ^ prints[at]) <= MOST_BITS
        found, waiting = waiting[near], waiting[~near]
        links += [(int(ids[at]), int(i)) for i in ids[found]]
        queue += found.tolist()
    return links


def _link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the members of each group; groups arrive one after another and may span batches."""
    held = [np.empty(0, np.int64) for _ in range(3)]

    def linked(group: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        prints = prints.view(np.uint64)
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[starts, len(group)])
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= MOST_BITS]
        links = [np.column_stack([ids[pairs], ids[pairs + 1]])]
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            links.append(np.array(link_group(prints[s : s + n], ids[s : s + n]), np.int64).reshape(-1, 2))
        a, b = np.unique(np.sort(np.concatenate(links), axis=1), axis=0).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        rows = [np.concatenate([h, np.asarray(batch.column(c))]) for h, c in zip(held, ("variant", "fingerprint", "node"), strict=True)]
        last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        if last:
            yield linked(*(r[:last] for r in rows))
        held = [r[last:] for r in rows]
    if len(held[0]):
        yield linked(*held)


def _variants(prints: DataFrame, half: str, bits: int, *kept: str) -> DataFrame:
    """One row per fingerprint, segment of ``half`` and deleted bit; ``variant`` is what is left."""
    low = F.expr(f"{half} & {(1 << bits) - 1}L")
    high = F.expr(f"shiftrightunsigned({half}, {bits}) & {(1 << bits) - 1}L")
    bit = F.col("_bit")
    segment = F.when(bit < bits, low).otherwise(high)
    left = segment.bitwiseAND(F.bitwise_not(F.expr(f"shiftleft(1L, cast(_bit % {bits} as int))")))
    exploded = prints.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(2 * bits - 1))))
    return exploded.select(*kept, (bit.cast("long") * (1 << bits) + left).alias("variant"))


def links(prints: DataFrame, most_members: int = 16384) -> DataFrame:
    """Links ``a, b`` that connect the ``node`` ids of distinct fingerprints within three bits.

    A variant shared by more than ``most_members`` fingerprints is cut again by the same rule: the
    other half is halved and one bit of it deleted. Members of such a group agree in all but 18
    bits, so no group grows without end, and none is dropped or capped.
    """
    spread = _variants(prints, "fingerprint", 32, "node", "fingerprint")
    shared = spread.groupBy("variant").agg(F.count("*").alias("members")).where("members > 1")
    # Each fingerprint has become 64 rows, which size estimates miss: never send either side to every task.
    grouped = spread.join(shared.hint("merge"), "variant")
    small = grouped.where(F.col("members") <= most_members)
    large = grouped.where(F.col("members") > most_members).select(
        "node", "fingerprint", F.col("variant").alias("first"),
        F.when(F.col("variant") < 2**37, F.expr("shiftrightunsigned(fingerprint, 32)")).otherwise(F.expr("fingerprint & 4294967295L")).alias("other"),
    )
    cut = _variants(large, "other", 16, "node", "fingerprint", "first").withColumn("variant", F.xxhash64("first", "variant"))
    together = small.select("variant", "fingerprint", "node").union(cut.select("variant", "fingerprint", "node"))
    return together.repartition("variant").sortWithinPartitions("variant").mapInArrow(_link_sorted, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Columns ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the least ``doc_id`` reachable over links of at most three differing bits.
    Documents with equal fingerprints meet before any link is searched, so a group of copies of
    any size costs one fingerprint. Texts that are NULL, empty or blank share fingerprint zero and
    are linked like any other. Rows without a ``doc_id`` are left out.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs.where("doc_id is not null"), shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    # Few bytes, but each fingerprint is about to become 64 rows: spread them over all tasks first.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = connected_components(links(distinct.repartition(tasks, "node")))
    labels = distinct.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of ``docs`` per group of near duplicates: the one with the least ``doc_id``.

    Of rows that repeat this ``doc_id`` one stays.
    """
    first = near_duplicates(docs.select("doc_id", "text"), shingle).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
