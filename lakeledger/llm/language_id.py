"""Language identification with bit-sliced n-gram filters.

One Bloom filter per language, stored side by side: a slot holds a bit for each
language, so a few lookups return all languages that contain an n-gram.  A text
has, per language, the number of its n-grams that the filter reports, corrected
for those it reports by chance; the highest number decides.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
LETTERS = 4                      # in an n-gram
SLOT_BITS = 20                   # the filters have 2 ** SLOT_BITS slots
HASHES = 3
# Training reads about so many documents of each language, and keeps the n-grams
# found in the most of them.
SAMPLE_DOCUMENTS = 3_000
NGRAMS = 20_000
ODD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


def ngrams(text: str | None) -> np.ndarray:
    """Hashes of the n-grams of a text's lower-cased letters; each stretch between
    letters counts as one space.  Empty if there is no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[codes]
    if not letter.any():
        return np.empty(0, np.uint64)
    codes = np.where(letter, codes, 0)[letter | np.append(True, letter[:-1])]
    codes = np.concatenate([[0], codes, [0] * (LETTERS - 1)]).astype(np.uint64)
    total = np.zeros(len(codes) - LETTERS + 1, np.uint64)
    for i in range(LETTERS):
        total = (total + codes[i:len(total) + i]) * ODD
    return total ^ (total >> np.uint64(29))


def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for i in range(HASHES):
        yield ((hashes * (ODD + np.uint64(2 * i))) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


@dataclass
class LanguageFilters:
    """``slots`` has a row of 64-bit masks per slot, a bit for each language."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, ngrams_of: dict[str, np.ndarray]) -> LanguageFilters:
        languages = sorted(ngrams_of)
        slots = np.zeros((1 << SLOT_BITS, -(-len(languages) // 64) or 1), np.uint64)
        for i, language in enumerate(languages):
            for at in _slots(ngrams_of[language]):
                slots[at, i // 64] |= np.uint64(1 << i % 64)
        return cls(languages, slots)

    def __post_init__(self):
        fill = [(self.slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()
                for i in range(len(self.languages))]
        self.chance = np.array(fill) ** HASHES

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language, and the share of the text's n-grams that are its own."""
        found = ngrams(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        masks = np.bitwise_and.reduce([self.slots[at] for at in _slots(found)])
        counts = np.array([np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64))
                           for i in range(len(self.languages))])
        own = (counts / len(found) - self.chance) / (1 - self.chance)
        best = int(np.argmax(own))
        return self.languages[best], float(np.clip(own[best], 0, 1))


def train(examples: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageFilters:
    """Filters from (key, text, lang) rows; rows with a null in any of them are left out.

    Reads about ``sample_documents`` documents of each language, drawn by ``key``.
    """
    rows = examples.select("key", "text", "lang").dropna()
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageFilters.build({})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, sample_documents / n))])[F.col("lang")]
    drawn = F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < share * 1_000_003

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.to_pandas()
            for lang, group in texts.groupby("lang"):
                found, n = np.unique(np.concatenate([np.unique(ngrams(t)) for t in group["text"]]),
                                     return_counts=True)
                yield pa.RecordBatch.from_pandas(pd.DataFrame(
                    {"lang": lang, "ngram": found.view(np.int64), "documents": n}), preserve_index=False)

    total = (rows.filter(drawn).select("lang", "text")
             .mapInArrow(count, "lang string, ngram long, documents long")
             .groupBy("lang", "ngram").agg(F.sum("documents").alias("documents")))
    order = Window.partitionBy("lang").orderBy(F.desc("documents"), "ngram")
    kept = total.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= NGRAMS)
    table = kept.select("lang", "ngram").toPandas()
    return LanguageFilters.build({lang: group["ngram"].to_numpy(np.int64).view(np.uint64)
                                  for lang, group in table.groupby("lang")})


def identify(text: Column, filters: LanguageFilters) -> Column:
    """A struct of lang and score for each whole text; ``und`` without any letter."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t) for t in texts], columns=["lang", "score"])
    return predict(text)
