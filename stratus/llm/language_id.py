"""Language identification by known words first, then ever shorter character n-grams.

The model holds, per language, the log frequency of its words and of the character n-grams
inside them. A known word is scored by its word frequencies; an unseen word falls back to the
longest n-grams of it that are known, down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.settings import checkpoint_root

UNDETERMINED = "und"
_LETTERS = re.compile(r"[^\W\d_]+")  # and number signs such as ½, which letters() takes out


def letters(text: str) -> Counter[str]:
    """The runs of letters of a text in lower case, counted."""
    counts = Counter(_LETTERS.findall(text.lower()))
    for word in [word for word in counts if not word.isalpha()]:
        times = counts.pop(word)
        for part in "".join(c if c.isalpha() else " " for c in word).split():
            counts[part] += times
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code-point order, and log frequencies in each by the row of a word or n-gram."""

    languages: tuple[str, ...]
    words: dict[str, int]
    ngrams: dict[str, int]
    logs: np.ndarray
    longest: int

    def backoff(self, word: str) -> np.ndarray:
        """Mean log frequencies of the longest known n-grams of an unseen lower-case word.

        Zero for every language where not even one of its letters is known.
        """
        padded = f" {word} "
        for n in range(min(self.longest, len(padded)), 0, -1):
            found = [row for i in range(len(padded) - n + 1) if (row := self.ngrams.get(padded[i : i + n])) is not None]
            if found:
                return self.logs[found].mean(0)
        return np.zeros(len(self.languages))


class Identifier:
    """Scores texts with a model, remembering the fallback scores of unseen words it has met."""

    def __init__(self, model: LanguageModel, most_remembered: int = 300_000) -> None:
        self.model, self.most = model, most_remembered
        self.rows = dict(model.words)
        self.logs = np.concatenate([model.logs[: len(model.words)], np.zeros((most_remembered, len(model.languages)))])

    def identify(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its share of the probability."""
        counts = letters(text or "")
        languages = self.model.languages
        if not counts or not languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(languages))
        new = [word for word in counts if word not in self.rows]
        if len(self.rows) + len(new) > len(self.logs):
            self.rows = dict(self.model.words)
            new = [word for word in counts if word not in self.rows]
        for word in new[self.most :]:
            total += counts.pop(word) * self.model.backoff(word)
        for word in new[: self.most]:
            self.logs[len(self.rows)] = self.model.backoff(word)
            self.rows[word] = len(self.rows)
        rows = np.fromiter(map(self.rows.__getitem__, counts), np.int64, len(counts))
        total += np.fromiter(counts.values(), float, len(counts)) @ self.logs[rows]
        shares = np.exp(total - total.max())
        best = int(np.argmax(shares))
        return languages[best], float(shares[best] / shares.sum())


def _log_frequencies(counts: np.ndarray, smoothing: float) -> np.ndarray:
    return np.log((counts + smoothing) / (counts.sum(0) + smoothing * max(1, len(counts))))


def _counts(counted: DataFrame, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """The distinct parts of ``part, lang, n``, in order, and their counts with a column per language."""
    sums = [F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("n"))), F.lit(0)) for lang in languages]
    found = counted.groupBy("part").agg(F.array(*sums).alias("counts")).orderBy("part").toArrow()
    return found["part"].to_pylist(), np.asarray(found["counts"].combine_chunks().flatten(), float).reshape(-1, len(languages))


def fit(labelled: DataFrame, key: Column | None = None, most_rows: int = 4_000, longest: int = 4, smoothing: float = 0.1) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows where either is NULL teach nothing.

    The model is a classifier fitted on about ``most_rows`` labelled rows, spread evenly over the
    languages and picked by a hash of ``key``, or else of the text. With a key that differs between
    rows, copies of a text are picked one by one, like any other row. Words are counted in Spark, per
    language, and the model keeps them all: its size is bounded by the rows it learns from.
    """
    taught = labelled.select("text", "lang", F.xxhash64(F.col("text") if key is None else key).alias("_picked_by")).where("text is not null and lang is not null")
    per_language = {r.lang: r.n for r in taught.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(per_language)
    if not languages:
        return LanguageModel((), {}, {}, np.zeros((0, 0)), longest)
    share = max(1, most_rows // len(languages))
    picked = F.lit(False)
    for lang, n in per_language.items():
        limit = int(min(1.0, share / n) * 2**32)
        picked |= (F.col("lang") == lang) & (F.pmod("_picked_by", F.lit(2**32)) < limit)
    checkpoint_root(labelled.sparkSession)
    every_word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1)))
    counted = taught.where(picked).select("lang", every_word.alias("part")).groupBy("part", "lang").agg(F.count("*").alias("n")).checkpoint()
    words, counts = _counts(counted, languages)
    tables, ngrams = [_log_frequencies(counts, smoothing)], {}
    padded = F.concat(F.lit(" "), "part", F.lit(" "))
    for n in range(1, longest + 1):
        starts = F.sequence(F.lit(1), F.length(padded) + 1 - n)
        inside = counted.where(F.length(padded) >= n).select("lang", "n", F.explode(F.transform(starts, lambda i: F.substring(padded, i, F.lit(n)))).alias("part"))
        parts, counts = _counts(inside.where("part != ' '"), languages)
        first = sum(map(len, tables))
        ngrams |= {part: first + row for row, part in enumerate(parts)}
        tables.append(_log_frequencies(counts, smoothing))
    return LanguageModel(tuple(languages), {word: row for row, word in enumerate(words)}, ngrams, np.concatenate(tables), longest)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row, from its whole ``text``.

    A text that is NULL or has no letter gets ``und`` and score 0. Repeated rows get the same
    answer; columns already named so are replaced; other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = Identifier(shared.value)
        for texts in parts:
            yield pd.DataFrame([known.identify(t) for t in texts], columns=["lang", "score"])

    named = docs.drop("lang_pred", "lang_score")
    return named.withColumn("_found", predict("text")).select(*[named[c] for c in named.columns], F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("lang_score"))
