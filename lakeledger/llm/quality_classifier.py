"""Quality scores from a small convolutional network over bytes, in numpy.

Learned filters slide over overlapping chunks of the whole document.  The
strongest response of each filter is kept and a last layer combines these into
the probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, STEP, FILTERS = 8, 2, 16      # bytes in a chunk, between chunks; filters
SAMPLE_DOCUMENTS = 3_000             # labelled documents that training reads at most
BLOCK = 1 << 16                      # chunks scored at once


@dataclass
class ByteNetwork:
    filters: np.ndarray              # WIDTH x 256 x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def responses(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response, where its chunk begins, and the bytes."""
        raw = np.frombuffer((text or "").encode(), np.uint8)
        data = np.concatenate([raw, np.zeros(WIDTH + len(raw) % STEP, np.uint8)])
        chunks = (len(data) - WIDTH) // STEP + 1
        best = np.full(FILTERS, -np.inf, np.float32)
        where = np.zeros(FILTERS, np.int64)
        for start in range(0, chunks, BLOCK):
            stop = min(chunks, start + BLOCK)
            total = np.zeros((stop - start, FILTERS), np.float32)
            for i in range(WIDTH):
                total += self.filters[i][data[start * STEP + i:(stop - 1) * STEP + i + 1:STEP]]
            at = total.argmax(axis=0)
            peak = total[at, np.arange(FILTERS)]
            where = np.where(peak > best, (at + start) * STEP, where)
            best = np.maximum(best, peak)
        return best, where, data

    def score(self, text: str | None) -> float:
        pooled = np.tanh(self.responses(text)[0] + self.bias)
        return float(1 / (1 + np.exp(-(pooled @ self.weights + self.offset))))


def fit(texts: list[str | None], good: list[int], rounds: int = 12, batch: int = 32,
        rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Train by Adam on the cross-entropy; only the strongest chunks get gradients."""
    draw = np.random.default_rng(seed)
    share = min(max(float(np.mean(good)) if good else 0.5, 0.01), 0.99)
    net = ByteNetwork(draw.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                      np.zeros(FILTERS), draw.normal(0, 0.5, FILTERS), float(np.log(share / (1 - share))))
    values = [net.filters, net.bias, net.weights, np.array([net.offset])]
    moments = [(np.zeros(v.shape), np.zeros(v.shape)) for v in values]
    step, unit = 0, np.arange(FILTERS)
    for _ in range(rounds):
        order = draw.permutation(len(texts))
        for start in range(0, len(order), batch):
            slopes = [np.zeros(v.shape) for v in values]
            chosen = order[start:start + batch]
            for n in chosen:
                best, where, data = net.responses(texts[n])
                pooled = np.tanh(best + net.bias)
                error = 1 / (1 + np.exp(-(pooled @ net.weights + net.offset))) - good[n]
                back = error * net.weights * (1 - pooled ** 2)
                for i in range(WIDTH):
                    slopes[0][i, data[where + i], unit] += back
                slopes[1] += back
                slopes[2] += error * pooled
                slopes[3] += error
            step += 1
            for value, slope, (first, second) in zip(values, slopes, moments):
                slope /= len(chosen)
                first += 0.1 * (slope - first)
                second += 0.001 * (slope ** 2 - second)
                value -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            net.offset = float(values[3][0])
    return net


def train(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ByteNetwork:
    """A network from documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``sample_documents`` labelled documents are read, drawn by doc_id.
    Null texts count as empty.  Without any label, all scores are near one half.
    """
    drawn = (labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
             .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "text", "quality").toPandas().sort_values("doc_id"))
    return fit(rows["text"].tolist(), rows["quality"].tolist())


def score(text: Column, network: ByteNetwork) -> Column:
    """The probability of good quality of each whole text; null counts as empty."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([network.score(t) for t in texts], dtype="float64")
    return scores(text)
