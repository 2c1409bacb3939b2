"""Scoring texts with an n-gram model that is learned and queried shard by shard.

Each predicted word is dealt out by the word before it, so everything a prediction needs, up to
the two words before, meets in one shard. A shard builds a trie from what is to be learned and
scores every prediction with it. Levels of the trie are Elias-Fano coded lists in one memory-mapped
file. Words too frequent for one shard are spread over several; what follows them is counted there
and added up over all shards before predictions fall back to it. A word is stored as its place among the successors of the word before, which keeps trigrams
small, and probabilities are quantised to 16 bits. Predictions of pairs never learned fall back to
word frequencies, which are counted first.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import free_memory, hash_words, pack, pieces, scramble, text_slices, unpack
from stratus.settings import new_work_dir

#: Stands for the end of a text, and before its first word; and in place of what precedes that.
END, NOTHING = np.uint64(0x9D8A4E3F21C60000), np.uint64(0x3B1F6C5DE2A70000)
SMOOTHING = 0.1
#: Bits of a word's hash by which predictions know it; counting uses all 64.
_KNOWN_BY = -1 << 16
_STEP = 1 / 4096
#: Arrays as long as a shard's predictions are worked through in slices of this size, to save memory.
_SLICE = 1 << 17


def _squeeze(values: np.ndarray) -> bytes:
    return zstandard.compress(pack(values), 1)


def _expand(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    return unpack(zstandard.decompress(data.as_buffer()), kind)


def _slices(size: int) -> Iterator[slice]:
    return (slice(i, min(i + _SLICE, size)) for i in range(0, size, _SLICE))


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([_expand(data, kind) for data in column])


class MonotoneList:
    """An ascending list of integers in Elias-Fano form: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, file) -> None:
        self.size = len(values)
        top = int(values[-1]) + 1 if self.size else 1
        self.kind = np.dtype(np.uint8 if top <= self.size << 8 else np.uint16 if top <= self.size << 16 else np.uint32)
        self.shift = 8 * self.kind.itemsize
        high = np.zeros(self.size + (top >> self.shift) + 1, bool)
        for now in _slices(self.size):
            high[(values[now] >> self.shift) + np.arange(now.start, now.stop)] = True
        self.low, self.high = _mapped(values.astype(self.kind), file), _mapped(np.packbits(high), file)

    def values(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high))[: self.size] - np.arange(self.size)
        return high << self.shift | self.low


def _mapped(values: np.ndarray, file) -> np.ndarray:
    """Append an array to a file and map it from there."""
    if not len(values):
        return values
    file.seek(0, 2)
    start = file.tell()
    file.write(values.tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", start, len(values))


def _quantised(log_probability: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-log_probability / _STEP), 0, 65535).astype(np.uint16)


def _discount(once: int, twice: int) -> float:
    """How much of a count goes to what was never seen, from how many occur once and twice."""
    return float(min(0.95, max(0.1, once / max(1, once + 2 * twice))))


def _level(counts: np.ndarray, parents: np.ndarray, size: int, file, whole: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
    """Quantised log probabilities of counted successors, and what is left to others by parent.

    The discount is taken from the ``whole`` counts.
    """
    discount = _discount((counts[whole] == 1).sum(), (counts[whole] == 2).sum())
    totals, distinct = np.bincount(parents, counts, size), np.bincount(parents, minlength=size)
    odds, left = np.empty(len(counts), np.uint16), np.empty(size, np.uint16)
    for now in _slices(len(counts)):
        odds[now] = _quantised(np.log10((counts[now] - discount) / totals[parents[now]]))
    for now in _slices(size):
        share = np.log10(np.maximum(discount * distinct[now], 1e-9) / np.maximum(totals[now], 1))
        left[now] = _quantised(np.where(totals[now] > 0, share, 0))
    return _mapped(odds, file), _mapped(left, file)


def _counted(ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and how often each occurs."""
    new = np.ones(len(ascending), bool)
    np.not_equal(ascending[1:], ascending[:-1], out=new[1:])
    first = np.flatnonzero(new)
    return ascending[first], np.diff(first, append=len(ascending))


def _found(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in a sorted list, and whether it is there."""
    at = np.minimum(np.searchsorted(values, wanted), max(0, len(values) - 1))
    return at, values[at] == wanted if len(values) else np.zeros(len(wanted), bool)


class Trie:
    """Trigrams ``before, context, word`` of numbers, given in the order of context and word, stored by context.

    ``spread`` tells for each number whether it is a context that other shards hold parts of.
    ``parts`` are the pairs counted here after such contexts: contexts, words and counts.
    """

    def __init__(self, before: np.ndarray, context: np.ndarray, word: np.ndarray, spread: np.ndarray, file) -> None:
        self.size, self.spread = np.int64(len(spread)), spread
        size = self.size
        pairs, counts = _counted(context * size + word)
        pair = np.repeat(np.arange(len(pairs), dtype=np.int32), counts)
        parents = pairs // size
        starts = np.searchsorted(parents, np.arange(size + 1))
        self.pairs, self.starts = MonotoneList(pairs, file), MonotoneList(starts, file)
        part = spread[parents]
        self.parts = parents[part], pairs[part] % size, counts[part]
        self.pair_odds, self.pair_left = _level(counts, parents, size, file, ~part)
        del pairs, counts, parents, part
        follows = context * size + before
        contexts = np.unique(follows)
        widths = np.diff(starts)[contexts // size]
        bases = np.cumsum(widths) - widths
        self.contexts, self.bases = MonotoneList(contexts, file), MonotoneList(bases, file)
        for now in _slices(len(follows)):
            follows[now] = bases[np.searchsorted(contexts, follows[now])] + pair[now] - starts[context[now]]
        del contexts, widths, pair
        follows.sort()
        triples, counts = _counted(follows)
        del follows
        self.triples = MonotoneList(triples, file)
        parents = np.searchsorted(bases, triples, side="right") - 1
        del triples
        self.triple_odds, self.triple_left = _level(counts, parents, len(bases), file)

    def score(self, before: np.ndarray, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log probability of each word after the two before it, and what it still lacks.

        That is the word's own frequency where the pair is unknown, or the pair's probability where
        only all shards together know it; the result is then the weight with which these count.
        """
        pairs, starts, contexts, bases, triples = (c.values() for c in (self.pairs, self.starts, self.contexts, self.bases, self.triples))
        logs, lacks_word, lacks_pair = np.empty(len(word)), np.empty(len(word), bool), self.spread[context]
        for now in _slices(len(word)):
            of = context[now]
            pair, known = _found(pairs, of * self.size + word[now])
            at, follows = _found(contexts, of * self.size + before[now])
            steps = np.where(known, self.pair_odds[pair] if len(self.pair_odds) else 0, self.pair_left[of]).astype(np.int64)
            steps[lacks_pair[now]] = 0
            lacks_word[now] = ~known & ~lacks_pair[now]
            if len(self.triple_odds):
                triple, whole = _found(triples, bases[at] + pair - starts[of])
                whole &= known & follows
                steps = np.where(whole, self.triple_odds[triple], steps + np.where(follows, self.triple_left[at], 0))
                lacks_pair[now] &= ~whole
            logs[now] = steps * -_STEP
        return logs, lacks_word, lacks_pair


def _parts(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a slice of texts; per token its word and text; per text its first token and if it teaches."""
    hashes, begins = hash_words(batch.column("text"), lower=True)
    tokens = np.insert(hashes, begins[1:], END)
    begins = begins + np.arange(len(begins))
    words, word = np.unique(tokens, return_inverse=True)
    return words, word.astype(np.int32), np.repeat(np.arange(batch.num_rows, dtype=np.int32), np.diff(begins)), begins[:-1], np.asarray(batch.column("learns").to_numpy(zero_copy_only=False), bool)


_COUNTED = "part int, ids binary, words binary, learned binary, holders binary, texts binary, times binary"


def _count(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Count the words of slices of text, each word once per text that holds it."""
    for batch in text_slices(batches, most_bytes=8 << 20):
        yield _count_slice(batch, parts)
        free_memory()


def _count_slice(batch: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    words, word, text, _, learns = _tokens(batch)
    learned = np.bincount(word[learns[text]], minlength=len(words)).astype(np.uint32)
    pairs, times = np.unique(word * np.int64(batch.num_rows) + text, return_counts=True)
    holders = np.bincount(pairs // batch.num_rows, minlength=len(words))
    cuts = np.searchsorted(_parts(words, parts), np.arange(parts + 1))
    ends = np.r_[0, np.cumsum(holders)][cuts]
    ids = _squeeze(np.diff(np.asarray(batch.column("doc_id")), prepend=0))
    rows = [
        (k, ids, _squeeze(words[cuts[k] : cuts[k + 1]]), _squeeze(learned[cuts[k] : cuts[k + 1]]), _squeeze(holders[cuts[k] : cuts[k + 1]].astype(np.uint32)),
         _squeeze((pairs[ends[k] : ends[k + 1]] % batch.num_rows).astype(np.uint32)), _squeeze(times[ends[k] : ends[k + 1]].astype(np.uint32)))
        for k in np.flatnonzero(np.diff(cuts)).tolist()
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 6, strict=True)], ["part", "ids", "words", "learned", "holders", "texts", "times"])


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The packed columns of each part; parts arrive one after another."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = np.asarray(batch.column("part"))
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if start == end:
                continue
            if held and held[-1].column("part")[0].as_py() != part[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of words with their counts, and of texts with the sums of their words' log counts."""
    for rows in _by_part(batches):
        words, at = np.unique(_joined(rows["words"], np.uint64), return_inverse=True)
        counts = np.bincount(at, _joined(rows["learned"], np.uint32)).astype(np.int64)
        none = pa.nulls(len(words))
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts), none.cast(pa.int64()), none.cast(pa.float64()), none.cast(pa.int64())], ["word", "learned", "doc_id", "logs", "known"])
        done, ids, logs, known, tokens = 0, [], [], [], []
        for row_ids, row_holders, row_texts, row_times in zip(*(rows[c] for c in ("ids", "holders", "texts", "times")), strict=True):
            holders = _expand(row_holders, np.uint32)
            of = np.repeat(counts[at[done : done + len(holders)]], holders)
            done += len(holders)
            doc, text, times = np.cumsum(_expand(row_ids, np.int64)), _expand(row_texts, np.uint32), _expand(row_times, np.uint32)
            total = np.bincount(text, times, len(doc))
            some = total > 0
            ids.append(doc[some])
            tokens.append(total[some])
            logs.append(np.bincount(text, times * np.log10(of + SMOOTHING), len(doc))[some])
            known.append(np.bincount(text, times * (of > 0), len(doc))[some])
        ids, logs, known, tokens = map(np.concatenate, (ids, logs, known, tokens))
        yield pa.record_batch([pa.nulls(len(ids), pa.int64()), pa.array(tokens.astype(np.int64)), pa.array(ids), pa.array(logs), pa.array(known.astype(np.int64))], ["word", "learned", "doc_id", "logs", "known"])


@dataclass(frozen=True)
class FrequentWords:
    """Words too frequent for one shard, ascending, and over how many shards each is spread."""

    words: np.ndarray
    shares: np.ndarray


_PREDICTED = "part int, ids binary, learns binary, words binary, before binary, context binary, word binary, sizes binary"


def _deal(batches: Iterator[pa.RecordBatch], parts: int, frequent: FrequentWords) -> Iterator[pa.RecordBatch]:
    """Deal out each token with the two before it by the one before.

    A frequent word is spread by the word before it, so trigrams stay together.
    """
    for batch in text_slices(batches, most_bytes=8 << 20):
        yield _deal_slice(batch, parts, frequent)
        free_memory()


def _deal_slice(batch: pa.RecordBatch, parts: int, frequent: FrequentWords) -> pa.RecordBatch:
    words, word, text, first, learns = _tokens(batch)
    words &= np.int64(_KNOWN_BY).view(np.uint64)
    hashes = np.r_[words, NOTHING]
    context, before = np.roll(word, 1), np.roll(word, 2)
    context[first], before[first] = word[first], len(words)
    place, spread = _found(frequent.words, words)
    target = words[context]
    if spread.any():
        some = np.flatnonzero(spread[context])
        target[some] = scramble(target[some] ^ (hashes[before[some]] % frequent.shares[place[context[some]]]))
    part = _parts(target, parts).astype(np.uint16 if parts < 65536 else np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    ids, taught = _squeeze(np.diff(np.asarray(batch.column("doc_id")), prepend=0)), _squeeze(learns.astype(np.uint8))
    rows = []
    for k in np.flatnonzero(np.diff(cuts)).tolist():
        mine = order[cuts[k] : cuts[k + 1]]
        three = [c[mine] for c in (before, context, word)]
        uses = np.bincount(np.concatenate(three), minlength=len(hashes))
        used = np.flatnonzero(uses)
        used = used[np.argsort(-uses[used], kind="stable")]
        uses[used] = np.arange(len(used))
        rows.append((k, ids, taught, _squeeze(hashes[used]), *(_squeeze(uses[c].astype(np.uint32)) for c in three), _squeeze(np.bincount(text[mine], minlength=batch.num_rows).astype(np.uint32))))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32()] + [pa.binary()] * 7, strict=True)], ["part", "ids", "learns", "words", "before", "context", "word", "sizes"])


_PAIRS = {"part": pa.int32(), "contexts": pa.binary(), "words": pa.binary(), "times": pa.binary(), "askers": pa.binary()}
_SCORED = {"doc_id": pa.int64(), "word": pa.int64(), "score": pa.float64(), **_PAIRS}


def _scored(size: int, **columns: np.ndarray | tuple) -> pa.RecordBatch:
    return pa.record_batch([pa.array(columns[c]).cast(kind) if c in columns else pa.nulls(size, kind) for c, kind in _SCORED.items()], list(_SCORED))


def _predictions(rows: pa.Table) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """The distinct words of a part; per prediction the numbers of its three words; ids of texts; per prediction its text.

    Predictions are in the order of the trie, where neighbours are looked up one after another.
    """
    dictionaries = [_expand(d, np.uint64) for d in rows["words"]]
    words = np.unique(np.concatenate(dictionaries))
    number = [np.searchsorted(words, d).astype(np.int32) for d in dictionaries]
    del dictionaries
    three = [np.concatenate([n[_expand(used, np.uint32)] for n, used in zip(number, rows[c], strict=True)]) for c in ("before", "context", "word")]
    ids = np.concatenate([np.cumsum(_expand(d, np.int64)) for d in rows["ids"]])
    text = np.repeat(np.arange(len(ids), dtype=np.int32), _joined(rows["sizes"], np.uint32))
    order = np.argsort(three[1] * np.int64(len(words)) + three[2])
    for column in (*three, text):
        column[:] = column[order]
    return words, three, ids, text


def _score(batches: Iterator[pa.RecordBatch], parts: int, frequent: FrequentWords) -> Iterator[pa.RecordBatch]:
    """Learn and score the predictions of each part.

    Rows with a ``score`` sum those of a text. Rows with a ``word`` name one of a text that still
    needs its own frequency. Rows with a ``part`` hold many pairs that follow frequent words: where
    they are counted, how many ``times``, and else the ``askers``, texts that need their count.
    """
    for rows in _by_part(batches):
        yield from _score_part(rows, parts, frequent)
        free_memory()


def _score_part(rows: pa.Table, parts: int, frequent: FrequentWords) -> Iterator[pa.RecordBatch]:
    words, three, ids, text = _predictions(rows)
    free_memory()
    opening = words[three[0]] == NOTHING
    learned = _joined(rows["learns"], np.uint8).astype(bool)[text] & ~opening
    place, spread = _found(frequent.words, words)
    with tempfile.TemporaryFile() as file:
        trie = Trie(*(c[learned] for c in three), spread, file)
        logs, lacks_word, lacks_pair = trie.score(*three)
        counted = trie.parts
        del trie
    logs[opening], lacks_word[opening], lacks_pair[opening] = 0, True, False
    total, some = np.bincount(text, logs, len(ids)), np.bincount(text, minlength=len(ids)) > 0
    yield _scored(int(some.sum()), doc_id=ids[some], score=total[some])
    numbers = words.view(np.int64)
    left = np.flatnonzero(lacks_word)
    for now in _slices(len(left)):
        yield _scored(len(left[now]), doc_id=ids[text[left[now]]], word=numbers[three[2][left[now]]])
    left = np.flatnonzero(lacks_pair)
    context = place[np.r_[counted[0], three[1][left]]].astype(np.uint16)
    word = words[np.r_[counted[1], three[2][left]]]
    times = np.r_[counted[2], np.zeros(len(left), np.int64)].astype(np.uint32)
    askers = np.r_[np.zeros(len(counted[0]), np.int64), ids[text[left]]]
    part = _parts(scramble(word ^ context), parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    packed = [(k, *(_squeeze(c[order[cuts[k] : cuts[k + 1]]]) for c in (context, word, times, askers))) for k in np.flatnonzero(np.diff(cuts)).tolist()]
    if packed:
        yield _scored(len(packed), **dict(zip(_PAIRS, zip(*packed, strict=True), strict=True)))


def _pairs(rows: pa.Table) -> tuple[np.ndarray, ...]:
    """A part's pairs in order: contexts, words, askers, counts over all shards, which are the first of their kind, which are asked for."""
    context, word, times, askers = (_joined(rows[c], kind) for c, kind in (("contexts", np.uint16), ("words", np.uint64), ("times", np.uint32), ("askers", np.int64)))
    order = np.lexsort((word, context))
    context, word, askers, asks = context[order], word[order], askers[order], times[order] == 0
    new = np.ones(len(order), bool)
    new[1:] = (context[1:] != context[:-1]) | (word[1:] != word[:-1])
    pair = np.cumsum(new) - 1
    total = np.bincount(pair, times[order]).astype(np.int64)
    return context, word, askers, total[pair], new, asks


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per frequent word how often it is followed, by how many words, and how many of these once and twice."""
    for rows in _by_part(batches):
        context, _, _, total, new, _ = _pairs(rows)
        context, total = context[new & (total > 0)], total[new & (total > 0)]
        found, at = np.unique(context, return_inverse=True)
        sums = [np.bincount(at, w, len(found)).astype(np.int64) for w in (total, total > 0, total == 1, total == 2)]
        yield pa.record_batch([pa.array(found.astype(np.int32)), *map(pa.array, sums)], ["context", "total", "followers", "once", "twice"])


def _answer(batches: Iterator[pa.RecordBatch], total: np.ndarray, followers: np.ndarray, discount: float) -> Iterator[pa.RecordBatch]:
    """Sums of log probabilities by text for the pairs that were asked for, and the words that no count was found for."""
    for rows in _by_part(batches):
        context, word, askers, times, _, asks = _pairs(rows)
        context, word, askers, times = (c[asks] for c in (context, word, askers, times))
        share = np.where(times > 0, times - discount, followers[context] * discount) / total[context]
        texts, at = np.unique(askers, return_inverse=True)
        yield pa.record_batch([pa.array(texts), pa.nulls(len(texts), pa.int64()), pa.array(np.bincount(at, np.log10(share), len(texts)).astype(np.float64))], ["doc_id", "word", "score"])
        left = times == 0
        yield pa.record_batch([pa.array(askers[left]), pa.array(word[left].view(np.int64)), pa.nulls(int(left.sum()), pa.float64())], ["doc_id", "word", "score"])


def score(docs: DataFrame, learns: Column, part_bytes: int = 10 << 20) -> DataFrame:
    """Columns ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every ``doc_id``.

    Words are runs of anything but ASCII white space, A-Z lower-cased; each text ends with one
    more token. The model learns from rows where ``learns`` is true. ``base_score`` sums the log10
    of smoothed word frequencies, ``score`` that of the trigram model. Seen trigrams and pairs get
    their discounted share, and what is left goes to shorter contexts, so the probabilities after
    a context add up to at most one. NULL and empty texts are one end token; rows that repeat a
    ``doc_id`` are scored together, and rows without one are left out. All counts cover all rows.

    ``part_bytes`` is the text whose predictions one shard holds. The driver gets two totals and
    the words of more than a quarter of a shard's tokens, at most 65,536, with what follows them in number.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "language-model")
    texts = docs.select("doc_id", "text", F.coalesce(learns, F.lit(False)).alias("learns")).where("doc_id is not null")
    parts = pieces(texts, part_bytes)
    counted = texts.mapInArrow(lambda b: _count(b, parts), _COUNTED).repartitionById(parts, F.col("part"))
    counted.mapInArrow(_sum, "word long, learned long, doc_id long, logs double, known long").write.parquet(f"{work}/words")
    counted = spark.read.parquet(f"{work}/words")
    words, sums = counted.where("word is not null").select("word", "learned"), counted.where("word is null")

    totals = words.where("learned > 0").agg(F.coalesce(F.sum("learned"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    space = float(np.log10(totals["tokens"] + SMOOTHING * (totals["distinct"] + 1)))
    most = max(totals["tokens"] // (4 * parts), totals["tokens"] // 65536, 1)
    words = words.groupBy(F.col("word").bitwiseAND(F.lit(_KNOWN_BY)).alias("word")).agg(F.sum("learned").alias("learned"))
    many = words.where(F.col("learned") > most).toPandas().sort_values("word", key=lambda c: c.to_numpy().view(np.uint64))
    frequent = FrequentWords(many["word"].to_numpy(np.int64).view(np.uint64), (many["learned"].to_numpy(np.int64) // most + 1).astype(np.uint64))

    dealt = texts.mapInArrow(lambda b: _deal(b, parts, frequent), _PREDICTED).repartitionById(parts, F.col("part"))
    dealt.mapInArrow(lambda b: _score(b, parts, frequent), "doc_id long, word long, score double, part int, contexts binary, words binary, times binary, askers binary").write.parquet(f"{work}/scores")
    scored = spark.read.parquet(f"{work}/scores")
    pairs = scored.where("part is not null").select(*_PAIRS).repartitionById(parts, F.col("part"))
    sums_of = ["total", "followers", "once", "twice"]
    followed = pairs.mapInArrow(_sum_pairs, "context int, total long, followers long, once long, twice long").groupBy("context").agg(*[F.sum(c).alias(c) for c in sums_of]).toPandas()
    total, followers = np.ones(len(many), np.int64), np.zeros(len(many), np.int64)
    total[followed["context"]], followers[followed["context"]] = followed["total"], followed["followers"]
    discount = _discount(followed["once"].sum(), followed["twice"].sum())
    pairs.mapInArrow(lambda b: _answer(b, total, followers, discount), "doc_id long, word long, score double").write.parquet(f"{work}/answers")
    answers = spark.read.parquet(f"{work}/answers")
    lacking = scored.where("word is not null").select("doc_id", "word")
    left = lacking.union(answers.where("word is not null").select("doc_id", "word")).join(words, "word").select("doc_id", (F.log10(F.col("learned") + SMOOTHING) - space).alias("score"))
    known = sums.groupBy("doc_id").agg(F.sum("learned").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("logs").alias("logs"))
    found = scored.where("score is not null").select("doc_id", "score").union(answers.where("score is not null").select("doc_id", "score")).union(left).groupBy("doc_id").agg(F.sum("score").alias("score"))
    return known.join(found, "doc_id").select(
        "doc_id", "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * space).alias("base_score"), "score",
    )
