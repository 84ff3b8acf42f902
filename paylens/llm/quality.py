"""Ordinal quality regression on graded ratings.

A cumulative-link model: one weight per hashed text feature is shared by all grades, and
ordered thresholds cut the resulting scale into grades, P(grade > k) = logistic(score -
threshold k). It gives an expected grade and the probability of reaching any grade.

Features are hashed strings of the text: its words, its runs of punctuation, and coarse
shares (repeated words, capitals, digits, punctuation, word length), so that junk made of
unseen words is recognised by its form.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.text_arrays import Shared, map_texts, mix, text_buffer, word_hashes

BUCKETS = 1 << 16


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket, value) of the hashed features of every whole text."""
    data, offsets = text_buffer(texts)
    n_rows = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)
    words, firsts = word_hashes(data, offsets, kind="punctuation")
    marks, mark_firsts = word_hashes(data, offsets, kind="letters")
    counts = np.diff(firsts)
    rows = np.repeat(np.arange(n_rows), counts)
    again = np.zeros(len(words) + 1)
    again[1:-1] = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1]) if len(words) else 0

    def total(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[starts[1:]] - sums[starts[:-1]]

    shares = [
        total(again[:-1], firsts) / np.maximum(counts, 1),
        total((data >= 65) & (data <= 90), offsets) / size,
        total((data >= 48) & (data <= 57), offsets) / size,
        np.diff(mark_firsts) / np.maximum(counts, 1),
        size / np.maximum(counts, 1) / 20,
        np.log1p(counts) / 12,
    ]
    forms = np.stack([np.uint64(k * 64 + 1) + np.minimum(np.ceil(20 * s), 40).astype(np.uint64)
                      for k, s in enumerate(shares)], axis=1)
    mark_counts = np.diff(mark_firsts)
    row = np.concatenate([rows, np.repeat(np.arange(n_rows), mark_counts), np.repeat(np.arange(n_rows), len(shares))])
    code = np.concatenate([words, mix(marks + np.uint64(1)), mix(forms.ravel())])
    value = np.concatenate([np.repeat(0.5 / np.sqrt(np.maximum(counts, 1)), counts),
                            np.repeat(2 / np.maximum(mark_counts, 1), mark_counts),
                            np.ones(n_rows * len(shares))])
    return row, (code % np.uint64(BUCKETS)).astype(np.int64), value


@dataclass
class QualityModel:
    """Shared weights and ordered thresholds; grade k is reached above threshold k - 1."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) for every text and threshold."""
        row, bucket, value = text_features(texts)
        score = np.bincount(row, weights=self.weights[bucket] * value, minlength=len(texts))
        return _logistic(score[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality(rated: DataFrame, grades: int, rating_col: str = "rating", text_col: str = "text",
                id_col: str = "doc_id", sample: int = 12_000, longest: int = 200_000, epochs: int = 12,
                seed: int = 5) -> QualityModel:
    """Fit on at most ``sample`` rated documents of up to ``longest`` characters, chosen by a
    hash of the id. Ratings are 0 .. grades - 1; other ones and null texts are left out.
    Without any rated row every grade is equally likely."""
    rows = (rated.where(F.col(rating_col).between(0, grades - 1) & (F.length(text_col) <= longest))
            .orderBy(F.xxhash64(id_col), id_col).limit(sample))

    def collect(texts):
        row, bucket, value = text_features(texts)
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(len(texts) + 1))
        out = []
        for a, b in zip(cuts, cuts[1:]):
            own, place = np.unique(bucket[order[a:b]], return_inverse=True)
            sums = np.bincount(place, weights=value[order[a:b]], minlength=len(own))
            out.append(own.astype("<u4").tobytes() + sums.astype("<f4").tobytes())
        return [pa.array(out, pa.binary())]

    found = map_texts(rows, collect, T.StructType([T.StructField("features", T.BinaryType())]), text_col,
                      [rating_col]).collect()
    thresholds = np.log(np.arange(1, grades) / np.arange(grades - 1, 0, -1.0))  # equal shares at score 0
    model = QualityModel(np.zeros(BUCKETS), thresholds)
    if not found:
        return model
    ratings = np.array([int(r[0]) for r in found])
    buckets = [np.frombuffer(r[1][: len(r[1]) // 2], "<u4").astype(np.int64) for r in found]
    values = [np.frombuffer(r[1][len(r[1]) // 2 :], "<f4").astype(float) for r in found]
    rng, squares, threshold_squares = np.random.default_rng(seed), np.full(BUCKETS, 1e-2), np.full(grades - 1, 1e-2)
    for epoch in range(epochs):
        for begin in range(0, len(found), 64):
            rows_ = rng.integers(0, len(found), 64)
            bucket, value = np.concatenate([buckets[r] for r in rows_]), np.concatenate([values[r] for r in rows_])
            owner = np.repeat(np.arange(64), [len(buckets[r]) for r in rows_])
            score = np.bincount(owner, weights=model.weights[bucket] * value, minlength=64)
            cuts = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
            y = ratings[rows_]
            upper, lower = 1 / (1 + np.exp(score - cuts[y + 1])), 1 / (1 + np.exp(score - cuts[y]))
            chance = np.maximum(upper - lower, 1e-9)
            slope = (1 - upper - lower) / 64  # of the mean log loss by the score
            grad = np.bincount(bucket, weights=slope[owner] * value, minlength=BUCKETS) + 1e-5 * model.weights
            squares += grad**2
            model.weights -= 0.1 * grad / np.sqrt(squares)
            steps = np.zeros(grades + 1)
            np.add.at(steps, y + 1, -upper * (1 - upper) / chance / 64)
            np.add.at(steps, y, lower * (1 - lower) / chance / 64)
            threshold_squares += steps[1:-1] ** 2
            moved = model.thresholds - 0.1 * steps[1:-1] / np.sqrt(threshold_squares)
            model.thresholds = np.maximum.accumulate(moved + 1e-3 * np.arange(grades - 1))  # stay ordered
    return model


def with_quality(docs: DataFrame, model: QualityModel, tail: int = 1, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with expected_grade and p_tail, the probability of grade ``tail`` or better,
    for every whole text (null: empty)."""
    shared = Shared(docs.sparkSession, model)  # bounded by the number of buckets

    def grade(texts):
        tails = shared.get().tails(texts)
        return [pa.array(tails.sum(axis=1)), pa.array(tails[:, tail - 1])]

    added = T.StructType([T.StructField("expected_grade", T.DoubleType()), T.StructField("p_tail", T.DoubleType())])
    return map_texts(docs, grade, added, text_col, keep)
