"""Finding benchmark items inside documents with a BM25 index and block-max pruning.

The index is over the benchmark: for every term, the items that hold it and what it adds to their
score, as a share of the score an item gets from its own text. Documents are cut into overlapping
passages and every passage is a query. Upper bounds per term, then per block of items, rule out
most work; every item at or above the threshold is scored in full and then checked word by word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import hash_words, pieces
from stratus.settings import checkpoint_root

_FLAGS = 20


def _words(text: str) -> list[bytes]:
    return [w.lower() for w in text.encode().split()]


def _expand(counts: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and posting numbers of rows that own ``counts`` postings from ``firsts`` on."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) + np.repeat(firsts - np.cumsum(counts) + counts, counts)


@dataclass(frozen=True)
class Postings:
    """For term ``t``, entries ``starts[t]:starts[t + 1]``: a slot and the score it gets."""

    starts: np.ndarray
    slots: np.ndarray
    scores: np.ndarray

    @staticmethod
    def of(entries: Sequence[dict[int, float]]) -> Postings:
        sizes = [len(e) for e in entries]
        slots = np.fromiter((s for e in entries for s in sorted(e)), np.int64, sum(sizes))
        scores = np.fromiter((e[s] for e in entries for s in sorted(e)), float, sum(sizes))
        return Postings(np.r_[0, np.cumsum(sizes)].astype(np.int64), slots, scores)

    def above(self, rows: np.ndarray, terms: np.ndarray, slots: int, threshold: float, allowed: np.ndarray | None = None, per: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, slot) whose scores add up to the threshold, in blocks ``allowed`` only."""
        at, posting = _expand(self.starts[terms + 1] - self.starts[terms], self.starts[terms])
        key = rows[at] * slots + self.slots[posting]
        if allowed is not None:
            kept = allowed[rows[at], self.slots[posting] // per]
            key, posting = key[kept], posting[kept]
        keys, inverse = np.unique(key, return_inverse=True) if allowed is not None else (np.arange((rows.max() + 1) * slots), key)
        keys = keys[np.bincount(inverse, self.scores[posting], len(keys)) >= threshold - 1e-9]
        return keys // slots, keys % slots


class BenchmarkIndex:
    """An inverted index over benchmark items ``(item_id, text)`` that have at least one word."""

    def __init__(self, items: Sequence[tuple[int, str]], threshold: float = 0.6, overlap: float = 0.8, shingle: int = 5, per_block: int = 8, k1: float = 1.2, b: float = 0.75) -> None:
        items = sorted(((i, t) for i, t in items if t and _words(t)), key=lambda x: (len(_words(x[1])), x[0]))
        self.threshold, self.overlap, self.shingle, self.per_block = threshold, overlap, shingle, per_block
        self.ids = [i for i, _ in items]
        self.texts = [t for _, t in items]
        bags = [Counter(_words(t)) for t in self.texts]
        lengths = [sum(bag.values()) for bag in bags]
        self.stride = max([128, *lengths])
        holders = Counter(w for bag in bags for w in bag)
        names = sorted(holders)
        hashes, _ = hash_words(pa.array([w.decode() for w in names], pa.string()))
        order = np.argsort(hashes)
        self.vocabulary, row = hashes[order], {names[o]: k for k, o in enumerate(order)}
        self.flags = np.zeros(1 << _FLAGS, bool)
        self.flags[self.vocabulary >> np.uint64(64 - _FLAGS)] = True
        mean = sum(lengths) / max(1, len(lengths))
        entries: list[dict[int, float]] = [{} for _ in names]
        for slot, (bag, length) in enumerate(zip(bags, lengths, strict=True)):
            gain = {w: np.log(1 + (len(bags) - holders[w] + 0.5) / (holders[w] + 0.5)) * n * (k1 + 1) / (n + k1 * (1 - b + b * length / mean)) for w, n in bag.items()}
            for w, g in gain.items():
                entries[row[w]][slot] = g / sum(gain.values())
        blocks: list[dict[int, float]] = [defaultdict(float) for _ in names]
        for e, bound in zip(entries, blocks, strict=True):
            for slot, score in e.items():
                bound[slot // per_block] = max(bound[slot // per_block], score)
        self.items, self.blocks = Postings.of(entries), Postings.of(blocks)
        self.bounds = np.array([max(e.values()) for e in entries])

    def _verified(self, slot: int, passage: str) -> bool:
        """Whether a passage holds the item: most of its shingles, and words of question and answer.

        The answer is the last sentence or line of an item that has several, else its last word. At
        least one word of either side must be there. The item's last word also counts where the text
        goes on without a space after it, if the word before it is in place too.
        """
        words = _words(self.texts[slot])
        n = min(self.shingle, len(words))
        shingles = {b" " + b" ".join(words[i : i + n]) + b" " for i in range(len(words) - n + 1)}
        present = _words(passage)
        joined = b" " + b" ".join(present) + b" "
        if sum(s in joined for s in shingles) < self.overlap * len(shingles):
            return False
        parts = [p for p in re.split(r"(?<=[.?!:\n])\s+", self.texts[slot]) if p.strip()]
        answer = len(_words(parts[-1])) if len(parts) > 1 else 1
        known = set(present)
        if b" " + b" ".join(words[-2:]) in joined:
            known.add(words[-1])
        sides = [side for side in (words[:-answer], words[-answer:]) if side]
        return all(sum(w in known for w in side) >= max(1, self.overlap * len(side) - 1) for side in sides)

    def search(self, texts: pa.Array) -> list[list[int]]:
        """The ids, ascending, of the items found in each whole text."""
        found: list[set[int]] = [set() for _ in range(len(texts))]
        hashes, begins = hash_words(texts, lower=True)
        at = np.flatnonzero(self.flags[hashes >> np.uint64(64 - _FLAGS)])
        term = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), max(0, len(self.vocabulary) - 1))
        hit = self.vocabulary[term] == hashes[at] if len(self.vocabulary) else np.zeros(len(at), bool)
        at, term = at[hit], term[hit]
        if not len(at):
            return [[] for _ in found]
        doc = np.searchsorted(begins, at, side="right") - 1
        counts = (begins[1:] - begins[:-1]) // self.stride + 2
        firsts = np.cumsum(counts) - counts
        strip = firsts[doc] + (at - begins[doc]) // self.stride
        key = np.unique(np.r_[strip, strip + 1] * len(self.vocabulary) + np.r_[term, term])
        passage, term = key // len(self.vocabulary), key % len(self.vocabulary)
        likely = np.bincount(passage, self.bounds[term]) >= self.threshold - 1e-9
        passage, term = passage[likely[passage]], term[likely[passage]]
        if not len(passage):
            return [[] for _ in found]
        names, rows = np.unique(passage, return_inverse=True)
        blocks = -(-len(self.ids) // self.per_block)
        allowed = np.zeros((len(names), blocks), bool)
        allowed[self.blocks.above(rows, term, blocks, self.threshold)] = True
        some = allowed.any(1)[rows]
        if some.any():
            for row, slot in zip(*self.items.above(rows[some], term[some], len(self.ids), self.threshold, allowed, self.per_block), strict=True):
                owner = int(np.searchsorted(firsts, names[row], side="right") - 1)
                if self.ids[slot] in found[owner]:
                    continue
                first = (names[row] - firsts[owner] - 1) * self.stride
                words = texts[owner].as_py().encode().split()[max(0, first) : first + 2 * self.stride]
                if self._verified(slot, b" ".join(words).decode()):
                    found[owner].add(self.ids[slot])
        return [sorted(f) for f in found]


def _finder(shared: Broadcast[BenchmarkIndex], column: Column) -> Column:
    @F.arrow_udf("array<long>")
    def find(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            out: list[list[int]] = []
            for i in range(0, len(texts), 256):
                out += shared.value.search(texts[i : i + 256])
            yield pa.array(out, pa.list_(pa.int64()))

    return find(column)


def with_items_found(docs: DataFrame, benchmark: DataFrame, index_bytes: int = 16 << 20) -> DataFrame:
    """Add ``items_found``, the ids of benchmark items that a whole ``text`` contains, ascending.

    An item is contained if one passage holds at least 0.8 of its five-word shingles, whatever the
    case of A-Z and the white space. NULL and empty texts contain none, and items without words or
    without an id are never found. A benchmark of more than ``index_bytes`` of text is searched in
    several indexes of that size, one after another, so a task holds one of them at a time. What is
    found is stored in between, in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    parts = pieces(items, index_bytes)
    result = docs.withColumn("items_found", F.array().cast("array<long>"))
    for k in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == k)
        shared = spark.sparkContext.broadcast(BenchmarkIndex([(r.item_id, r.text) for r in chosen.collect()]))
        result = result.withColumn("items_found", F.array_sort(F.array_union("items_found", _finder(shared, F.col("text")))))
        if parts > 1:
            checkpoint_root(spark)
            result = result.checkpoint()
            shared.unpersist()
    return result
