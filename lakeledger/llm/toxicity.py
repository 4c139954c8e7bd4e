"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits in place of letters
hide nothing.  One automaton finds all words of the lexicon at once.  Words inside
a phrase known to be harmless don't count.  The weights found add up and are
divided by the logarithm of the text's length.

The lexicon, its weights and the harmless phrases are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.storage import stored

SAMPLE_DOCUMENTS = 10_000      # labelled documents that training reads at most
CANDIDATES = 2_000             # words and stems whose weights are fitted
MIN_DOCUMENTS = 3              # toxic documents that must hold an entry of the lexicon
MIN_RATIO = 4                  # how much more often toxic documents must hold it than clean ones
STEMS = (4, 5, 6)              # letters of the word stems that the lexicon may hold
TASKS = 64                     # that the sample is spread over
LONGEST_WORD = 40              # longer runs of letters are no words
# Letters of other scripts, and the digits and signs, that are read as Latin letters.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ј": "j", "ѕ": "s",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "ԁ": "d", "ո": "n",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "i",
}


class _Folding(dict):
    """Maps every character to one letter, or to a space if it is none."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        base = unicodedata.normalize("NFKD", letter).lower()[:1]
        base = LOOK_ALIKES.get(letter.lower()) or (LOOK_ALIKES.get(base, base) if base.isalpha() else " ")
        # A small l and a capital i look like a 1, so all three are one letter.
        self[code] = "i" if base == "l" else base if base.isalpha() else " "
        return self[code]


_FOLDING = _Folding()


# Digits and signs without a letter beside them, and signs after a word, are no letters.
_NO_LETTERS = re.compile(r"(?<![^\W\d_])[\d@$!|]+(?![\d@$!|]|[^\W\d_])|[!|]+(?![^\W\d_])")


def fold(text: str | None) -> list[str]:
    """The words of a text in folded letters."""
    return _NO_LETTERS.sub(" ", text or "").translate(_FOLDING).split()


def entries(words: list[str]) -> set[str]:
    """What the lexicon may hold of these words: " word " and, for its inflected forms, " stem"."""
    short = {word for word in words if len(word) <= LONGEST_WORD}
    return {f" {word} " for word in short} | {f" {word[:n]}" for word in short for n in STEMS if len(word) > n}


@dataclass
class Lexicon:
    """Folded words and stems with their weights, and phrases in which they are harmless."""

    weights: dict[str, float]
    harmless: set[str] = field(default_factory=set)
    scale: float = 1.0
    offset: float = 0.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry in {*self.weights, *self.harmless}:
            automaton.add_word(entry, entry)
        automaton.make_automaton()
        return automaton

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_automaton"}

    def hits(self, words: list[str]) -> Counter:
        """How often each entry of the lexicon is found outside harmless phrases."""
        if not self.weights:
            return Counter()
        found, covered = [], []
        for end, entry in self._automaton.iter(f" {' '.join(words)} "):
            begin = end + 1 - len(entry)
            if entry in self.harmless:
                covered.append((begin, end))
            if entry in self.weights:
                found.append((begin, end, entry))
        if covered:
            found = [hit for hit in found if not any(a <= hit[0] and hit[1] <= b for a, b in covered)]
        return Counter(entry for *_, entry in found)

    def density(self, text: str | None) -> float:
        words = fold(text)
        total = sum(self.weights[entry] * n for entry, n in self.hits(words).items())
        return total / math.log(math.e + len(words))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.density(text) + self.offset, -50, 50))))


def _fit(held: np.ndarray, toxic: np.ndarray, steps: int = 200) -> np.ndarray:
    """Weights, none below 0, of a logistic regression with a small penalty on their squares."""
    weights, ahead, offset, pace = np.zeros(held.shape[1]), np.zeros(held.shape[1]), -2.0, 1.0
    rate = 4 * len(held) / max(float((held.sum(axis=1) @ held).max()), 1.0)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(held @ ahead + offset))) - toxic
        new = np.maximum(ahead - rate * (error @ held / len(held) + ahead / len(held)), 0)
        offset -= error.mean()
        next_pace = (1 + math.sqrt(1 + 4 * pace ** 2)) / 2
        ahead = new + (pace - 1) / next_pace * (new - weights)
        weights, pace = new, next_pace
    return weights


def _calibrate(density: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Scale and offset that turn densities into probabilities."""
    spread = density[density > 0].mean() if (density > 0).any() else 1.0
    x = np.column_stack([density / spread, np.ones(len(density))])
    values = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ values, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * values
        values += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(max(values[0], 0) / spread), float(values[1])


def _harmless_phrases(sample: DataFrame, weights: dict[str, float]) -> set[str]:
    """Pairs of a lexicon word and a neighbour that occur in clean documents mostly."""
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for toxic, text in zip(batch[0].to_pylist(), batch[1]):
                words = fold(text.as_py())
                telling = [not weights.keys().isdisjoint(entries([word])) for word in words]
                counts.update({(toxic, f" {words[i]} {words[i + 1]} ") for i in range(len(words) - 1)
                               if telling[i] or telling[i + 1]})
            yield pa.RecordBatch.from_pandas(pd.DataFrame(
                [(*key, n) for key, n in counts.items()], columns=["toxic", "phrase", "n"]),
                schema=pa.schema([("toxic", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())]),
                preserve_index=False)

    counted = sample.select("toxic", "text").mapInArrow(phrases, "toxic int, phrase string, n long")
    clean, toxic = (F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)) for t in (0, 1))
    rows = (counted.groupBy("phrase").agg(clean.alias("clean"), toxic.alias("bad"))
            .filter((F.col("clean") >= MIN_DOCUMENTS) & (F.col("clean") > 4 * F.col("bad")))
            .orderBy(F.desc("clean"), "phrase").limit(CANDIDATES).collect())
    return {r["phrase"] for r in rows}


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Lexicon:
    """A lexicon from documents whose ``toxic`` in ``labels`` is 0 or 1.

    At most ``sample_documents`` labelled documents are read, drawn by doc_id; of
    several labels of a document one counts.  Null texts count as empty.  Without
    both toxic and clean labels the lexicon is empty and all scores are alike.
    """
    drawn = (labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents))
    sample = stored(docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "toxic", "text")
                    .repartition(TASKS, "doc_id"), "toxicity-sample")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Lexicon({})

    def count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for toxic, text in zip(batch[0].to_pylist(), batch[1]):
                counts.update((toxic, entry) for entry in entries(fold(text.as_py())))
            yield pa.RecordBatch.from_pandas(pd.DataFrame(
                [(*key, n) for key, n in counts.items()], columns=["toxic", "entry", "n"]),
                schema=pa.schema([("toxic", pa.int32()), ("entry", pa.string()), ("n", pa.int64())]),
                preserve_index=False)

    counted = sample.select("toxic", "text").mapInArrow(count_entries, "toxic int, entry string, n long")
    clean, toxic = (F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)) for t in (0, 1))
    lean = F.col("bad") / totals[1] - MIN_RATIO * F.col("clean") / totals[0]
    candidates = [r["entry"] for r in counted.groupBy("entry").agg(clean.alias("clean"), toxic.alias("bad"))
                  .filter((F.col("bad") >= MIN_DOCUMENTS) & (lean > 0))
                  .orderBy(F.desc(lean), "entry").limit(CANDIDATES).collect()]
    if not candidates:
        return Lexicon({})
    place = {entry: i for i, entry in enumerate(candidates)}

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [sorted(place[e] for e in entries(fold(text.as_py())) if e in place) for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(held, pa.list_(pa.int32()))], ["toxic", "held"])

    rows = sample.select("toxic", "text").mapInArrow(find_candidates, "toxic int, held array<int>").toPandas()
    held = np.zeros((len(rows), len(candidates)), np.float32)
    for row, columns in enumerate(rows["held"]):
        held[row, columns] = 1
    fitted = _fit(held, rows["toxic"].to_numpy(float))
    weights = {e: float(x) for e, x in zip(candidates, fitted) if x > 0.05 * fitted.max()}
    lexicon = Lexicon(weights, _harmless_phrases(sample, weights))

    def densities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array([lexicon.density(t.as_py()) for t in batch[1]], pa.float64())],
                ["toxic", "density"])

    final = sample.select("toxic", "text").mapInArrow(densities, "toxic int, density double").toPandas()
    lexicon.scale, lexicon.offset = _calibrate(final["density"].to_numpy(), final["toxic"].to_numpy(float))
    return lexicon


def score(text: Column, lexicon: Lexicon) -> Column:
    """The probability that each whole text is toxic; null counts as empty."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t) for t in texts], dtype="float64")
    return scores(text)
