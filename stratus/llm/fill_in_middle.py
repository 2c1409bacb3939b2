"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two places between units, such as lines, and written as prefix, suffix, middle
with a marker before each part. The places are found with a wavelet matrix over the classes of the
text's characters: it counts any class before any position in two steps, so one structure numbers
the units, locates the n-th of them by bisection, and tells how many characters lie before a cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import text_slices

# Classes of the bytes of UTF-8 text.
OTHER, CONTINUATION, SPACE, NEWLINE = range(4)
CLASS = np.full(256, OTHER, np.uint8)
CLASS[0x80:0xC0] = CONTINUATION
CLASS[[9, 11, 12, 13, 32]] = SPACE
CLASS[10] = NEWLINE

#: The classes that end a unit. What follows the last end is a unit too.
UNITS = {"line": (NEWLINE,), "word": (SPACE, NEWLINE)}

MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
_BEFORE = np.array([0xFF00 >> i & 0xFF for i in range(8)], np.uint8)


class Bits:
    """A bit vector that counts the ones before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        self.packed = np.append(np.packbits(bits), np.uint8(0))
        self.counts = np.zeros(len(self.packed), np.int32)
        np.cumsum(_ONES[self.packed[:-1]], out=self.counts[1:], dtype=np.int32)

    def ones(self, ends: np.ndarray) -> np.ndarray:
        at = ends >> 3
        return self.counts[at].astype(np.int64) + _ONES[self.packed[at] & _BEFORE[ends & 7]]


class WaveletMatrix:
    """Counts each symbol of a sequence before any position, one bit vector a level."""

    def __init__(self, symbols: np.ndarray, n_bits: int) -> None:
        self.levels: list[tuple[int, Bits, int]] = []
        for level in reversed(range(n_bits)):
            ones = (symbols >> level & 1).astype(bool)
            self.levels.append((level, Bits(ones), len(ones) - int(np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``ends``."""
        start = np.zeros(1, np.int64)
        for level, bits, zeros in self.levels:
            if symbol >> level & 1:
                start, ends = zeros + bits.ones(start), zeros + bits.ones(ends)
            else:
                start, ends = start - bits.ones(start), ends - bits.ones(ends)
        return ends - start


class TextUnits:
    """Numbers and locates the units of many texts that lie in one buffer."""

    def __init__(self, texts: pa.Array, unit: str) -> None:
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.matrix = WaveletMatrix(CLASS[raw], 2)
        self.ending = UNITS[unit]
        self.starts, self.ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        self.before = self._ended(self.starts)
        open_end = self._ended(self.ends) == self._ended(np.maximum(self.ends - 1, self.starts))
        self.counts = self._ended(self.ends) - self.before + (open_end & (self.ends > self.starts))

    def _ended(self, positions: np.ndarray) -> np.ndarray:
        """How many units end before each position."""
        return sum(self.matrix.rank(symbol, positions) for symbol in self.ending)

    def after(self, numbers: np.ndarray) -> np.ndarray:
        """For each text, how many of its characters its first ``numbers`` units hold."""
        low, high = self.starts, self.ends
        while np.any(low < high):
            middle = (low + high) // 2
            enough = self._ended(middle) - self.before >= numbers
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        tails = self.matrix.rank(CONTINUATION, low) - self.matrix.rank(CONTINUATION, self.starts)
        return low - self.starts - tails


def _cuts(text: Column, one: Column, other: Column, unit: str) -> Column:
    """Struct (units, first, second): the number of units, and the characters before either cut."""

    @F.arrow_udf("units long, first long, second long")
    def cut(parts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in parts:
            batch = pa.RecordBatch.from_arrays(list(columns), ["text", "one", "other"])
            found = []
            for part in text_slices(iter([batch])):
                units = TextUnits(part.column("text"), unit)
                one, other = (np.asarray(part.column(c)) % (units.counts + 1) for c in ("one", "other"))
                cuts = [units.counts, units.after(np.minimum(one, other)), units.after(np.maximum(one, other))]
                found.append(pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in cuts], ["units", "first", "second"]))
            yield pa.concat_arrays(found) if found else pa.array([], pa.struct([(c, pa.int64()) for c in ("units", "first", "second")]))

    return cut(text, one, other)


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    unit: str = "line",
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Add ``fim_text``, every whole ``text`` rearranged, with what was done to it.

    ``fim_units`` counts the text's units (see ``UNITS``), ``fim_form`` is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain``, and ``fim_prefix_chars`` and
    ``fim_middle_chars`` are the lengths of two parts, NULL if plain. All draws come from the SHA-256
    of ``seed:key``, so a rerun gives the same output whatever the partitions, and repeated rows
    come out alike; a NULL key draws as an empty one. ``percent`` of the texts are rearranged,
    ``suffix_first_percent`` of these with the suffix first. Texts that are NULL (taken as empty),
    empty or that hold a marker stay plain, so :func:`restored` can always undo it. Earlier columns
    of these names are replaced; other columns pass through.
    """
    for one in markers:
        overlaps = (one.endswith(other[:n]) for other in markers for n in range(1, len(other)))
        if not one or any(overlaps) or sum(one in other for other in markers) > 1:
            raise ValueError(f"marker {one!r} could be misread next to other text")
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, start, 8), 16, 10).cast("long") for start in (1, 9, 17, 25)]
    cuts = _cuts(text, draws[0], draws[1], unit)
    held = F.lit(False)
    for marker in markers:
        held |= F.contains(text, F.lit(marker))
    plain = (F.length(text) == 0) | held | (draws[2] % 100 >= percent)
    form = F.when(plain, PLAIN).when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    cut = docs.withColumns({"_cuts": cuts, "fim_form": form})
    first, second = F.col("_cuts.first").cast("int"), F.col("_cuts.second").cast("int")
    parts = {
        markers[0]: F.substring(text, F.lit(1), first),
        markers[1]: F.substring(text, second + 1, F.length(text)),
        markers[2]: F.substring(text, first + 1, second - first),
    }
    prefix, suffix, middle = ([F.lit(marker), part] for marker, part in parts.items())
    arranged = (
        F.when(F.col("fim_form") == PLAIN, text)
        .when(F.col("fim_form") == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(F.concat(*prefix, *suffix, *middle))
    )
    rearranged = F.col("fim_form") != PLAIN
    return cut.withColumns(
        {
            "fim_units": F.col("_cuts.units"),
            "fim_prefix_chars": F.when(rearranged, F.col("_cuts.first")),
            "fim_middle_chars": F.when(rearranged, F.col("_cuts.second") - F.col("_cuts.first")),
            "fim_text": arranged,
        }
    ).drop("_cuts")


def restored(fim_text: Column | str, fim_form: Column | str, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form alone."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (fim_text, fim_form))
    prefix, suffix, middle = map(F.lit, markers)

    def between(marker: Column, after: Column) -> Column:
        return F.split_part(F.split_part(output, marker, F.lit(2)), after, F.lit(1))

    last = F.split_part(output, middle, F.lit(2))
    return (
        F.when(form == PREFIX_FIRST, F.concat(between(prefix, suffix), last, between(suffix, middle)))
        .when(form == SUFFIX_FIRST, F.concat(between(prefix, middle), last, between(suffix, prefix)))
        .otherwise(output)
    )
