"""A convolutional text classifier for toxic documents, trained in NumPy.

Words are known by their hashes only. Every filter spans one to three words; a document's
features are each filter's largest response over the whole text, so one toxic phrase counts
in a text of any length. Words that the training sample hardly holds have a zero embedding.
Thresholds for rejecting a document are calibrated per language on labelled rows that the
weights were not fitted on; the score itself never sees the language.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.text_arrays import Shared, map_texts, text_buffer, word_hashes

WIDTHS = (1, 2, 3)
SLOTS = 1 << 18


@dataclass
class ToxicityModel:
    """Weights of the network; ``thresholds`` maps a language to its rejection threshold."""

    words: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.7

    def prepare(self) -> None:
        """Lookup tables: the embedding times every filter column, once per task."""
        self.slots = np.zeros(SLOTS, dtype=np.int32)
        order = np.arange(len(self.words))[::-1]  # earlier words win a shared slot
        self.slots[(self.words[order] & np.uint64(SLOTS - 1)).astype(np.int64)] = order + 1
        self.tags = np.concatenate([np.zeros(1, np.uint64), self.words])
        self.tables = [[self.embeddings @ f[k] for k in range(len(f))] for f in self.filters]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Embedding rows of words; 0 for unknown ones."""
        found = self.slots[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
        return np.where(self.tags[found] == hashes, found, 0)

    def responses(self, ids: np.ndarray, firsts: np.ndarray,
                  keep_maps: bool = False) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Per text the largest response of each filter; ``ids`` of all texts lie end to end.
        The responses at every place, many times the size of the texts, are kept for training only."""
        rows = len(firsts) - 1
        gap = max(WIDTHS)  # unknown words between texts, so no filter spans two of them
        starts = firsts[:-1] + gap * np.arange(rows)
        padded = np.zeros(len(ids) + gap * rows + gap, dtype=np.int64)
        padded[np.arange(len(ids)) + gap * np.repeat(np.arange(rows), np.diff(firsts))] = ids
        size, all_maps, best = len(padded) - gap, [], []
        for tables, bias in zip(self.tables, self.biases):
            maps = sum(table[padded[k : k + size]] for k, table in enumerate(tables)) + bias
            best.append(np.maximum.reduceat(maps, starts, axis=0))
            if keep_maps:
                all_maps.append(maps)
        return np.concatenate(best, axis=1), all_maps, padded

    def scores(self, ids: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        if len(firsts) < 2:
            return np.zeros(0)
        best, _, _ = self.responses(ids, firsts)
        return 1 / (1 + np.exp(-np.clip(np.maximum(best, 0) @ self.dense + self.offset, -30, 30)))

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        hashes, firsts = word_hashes(*text_buffer(texts), kind="punctuation")
        return self.scores(self.ids(hashes), firsts)


def training_sample(labelled: DataFrame, per_class: int, text_col: str, label_col: str, lang_col: str,
                    id_col: str, longest: int) -> list:
    """At most ``per_class`` documents of either label, in an order fixed by their ids, as
    (label, language, word hashes)."""
    rows = labelled.where(F.col(label_col).isin(0, 1) & (F.length(text_col) <= longest))
    parts = [rows.where(F.col(label_col) == k).orderBy(F.xxhash64(id_col), id_col).limit(per_class) for k in (0, 1)]

    def hashed(texts):
        words, firsts = word_hashes(*text_buffer(texts), kind="punctuation")
        return [[words[a:b].tobytes() for a, b in zip(firsts, firsts[1:])]]

    sample = map_texts(parts[0].union(parts[1]), hashed, T.StructType([T.StructField("words", T.BinaryType())]),
                       text_col, [label_col, lang_col])
    return [(int(r[0]), r[1], np.frombuffer(r[2], np.uint64)) for r in sample.collect()]


def fit_toxicity(labelled: DataFrame, per_class: int = 4000, epochs: int = 6, text_col: str = "text",
                 label_col: str = "toxic", lang_col: str = "lang", id_col: str = "doc_id",
                 longest: int = 200_000, seed: int = 7) -> ToxicityModel:
    """Fit on a bounded sample: ``per_class`` documents of either label, of up to ``longest``
    characters each. Rows with a null label or text are left out. Without examples of both
    labels every document scores 0."""
    sample = training_sample(labelled, per_class, text_col, label_col, lang_col, id_col, longest)
    rng = np.random.default_rng(seed)
    rng.shuffle(sample)
    held = len(sample) // 5
    model = _fit(sample[held:], epochs, rng)
    _calibrate(model, sample[:held])
    return model


def _document_counts(texts: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words in ascending order, and how many of the texts hold each."""
    seen = [np.unique(words) for words in texts]
    return np.unique(np.concatenate(seen), return_counts=True)


def _fit(sample: list, epochs: int, rng: np.random.Generator, size: int = 8, filters: int = 8,
         vocabulary: int = 1 << 15, batch: int = 32, rate: float = 0.02) -> ToxicityModel:
    labels = np.array([x[0] for x in sample], dtype=float)
    positive = int(labels.sum())
    model = ToxicityModel(np.zeros(0, np.uint64), np.zeros((1, size), np.float32),
                          [np.zeros((w, size, filters), np.float32) for w in WIDTHS],
                          [np.zeros(filters, np.float32) for _ in WIDTHS],
                          np.zeros(filters * len(WIDTHS), np.float32), -30.0)
    if not positive or positive == len(sample):
        model.prepare()
        return model
    words, counts = _document_counts(x[2] for x in sample)
    toxic_words, toxic_counts = _document_counts(x[2] for x in sample if x[0])
    toxic = np.zeros(len(words))
    toxic[np.searchsorted(words, toxic_words)] = toxic_counts
    base = positive / len(sample)
    share = (toxic + 4 * base) / (counts + 4)  # a few sightings prove little
    odds = np.log(share / (1 - share)) - np.log(base / (1 - base))
    weight = np.abs(odds) * np.sqrt(counts) * (counts >= 2)
    kept = np.argsort(-weight, kind="stable")[:vocabulary]
    kept = kept[counts[kept] >= 2]
    model.words = words[kept]
    # The first dimension starts as the word's log-odds and is what the filters read at first.
    model.embeddings = rng.normal(0, 0.05, (len(kept) + 1, size)).astype(np.float32)
    model.embeddings[1:, 0] = np.clip(odds[kept] - 1, 0, 4)
    model.embeddings[0] = 0
    for f in model.filters:
        f[:] = rng.normal(0, 0.1, f.shape)
        f[:, 0, :] += 0.5
    model.dense = np.full(filters * len(WIDTHS), 0.2, np.float32)
    model.offset = -3.0
    model.prepare()
    ids = [model.ids(x[2]) for x in sample]
    squares = [np.full_like(p, 1e-3) for p in [model.embeddings, *model.filters, *model.biases, model.dense]]
    offset_square = 1e-3
    for _ in range(epochs):
        order = rng.permutation(len(sample))
        for begin in range(0, len(order), batch):
            rows = order[begin : begin + batch]
            firsts = np.concatenate([[0], np.cumsum([len(ids[r]) for r in rows])])
            best, maps, padded = model.responses(np.concatenate([ids[r] for r in rows]), firsts, keep_maps=True)
            starts = firsts + max(WIDTHS) * np.arange(len(firsts))
            active = np.maximum(best, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ model.dense + model.offset, -30, 30)))
            error = ((chance - labels[rows]) / len(rows)).astype(np.float32)
            grads = [np.zeros_like(model.embeddings), *(np.zeros_like(f) for f in model.filters),
                     *(np.zeros_like(b) for b in model.biases), active.T @ error]
            back = error[:, None] * model.dense * (best > 0)
            for w, width in enumerate(WIDTHS):
                columns = slice(w * filters, (w + 1) * filters)
                top = np.stack([a + maps[w][a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])])
                flow = back[:, columns]
                grads[1 + len(WIDTHS) + w] += flow.sum(axis=0)
                for k in range(width):
                    at = padded[top + k]  # texts x filters
                    grads[1 + w][k] += np.einsum("tfd,tf->df", model.embeddings[at], flow)
                    np.add.at(grads[0], at, flow[..., None] * model.filters[w][k].T)
            grads[0][0] = 0
            for p, g, s in zip([model.embeddings, *model.filters, *model.biases, model.dense], grads, squares):
                s += g * g
                p -= rate * g / np.sqrt(s)
            offset_square += float(error.sum()) ** 2
            model.offset -= rate * float(error.sum()) / offset_square**0.5
            model.tables = [[model.embeddings @ f[k] for k in range(len(f))] for f in model.filters]
    return model


def _calibrate(model: ToxicityModel, sample: list, least: int = 10) -> None:
    """Per language the threshold with the best F1, in the middle of the gap it lies in."""
    if not sample:
        return
    scores = np.concatenate([model.scores(model.ids(x[2]), np.array([0, len(x[2])])) for x in sample])
    labels = np.array([x[0] for x in sample])

    def best(own: np.ndarray) -> float:
        order = np.argsort(-scores[own])
        s, y = scores[own][order], labels[own][order]
        f1 = 2 * np.cumsum(y) / (np.arange(1, len(y) + 1) + y.sum())
        f1[:-1][s[:-1] == s[1:]] = 0  # equal scores can't be parted
        at = int(f1.argmax())
        return float((s[at] + (s[at + 1] if at + 1 < len(s) else 0)) / 2)

    if labels.any():
        model.default_threshold = best(np.ones(len(labels), bool))
    for lang in {x[1] for x in sample if x[1] is not None}:
        own = np.array([x[1] == lang for x in sample])
        if least <= labels[own].sum() < own.sum():
            model.thresholds[lang] = best(own)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score",
                  keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the score of every whole text (null: empty), between 0 and 1."""
    shared = Shared(docs.sparkSession, model)  # bounded by the vocabulary size

    def score(texts):
        return [pa.array(shared.get().score_texts(texts), pa.float64())]

    return map_texts(docs, score, T.StructType([T.StructField(score_col, T.DoubleType())]), text_col, keep)


def rejected(model: ToxicityModel, score_col: str = "score", lang_col: str = "lang"):
    """Whether a scored row reaches the threshold of its language (a column expression)."""
    threshold = F.lit(model.default_threshold)
    for lang, value in sorted(model.thresholds.items()):
        threshold = F.when(F.col(lang_col) == lang, F.lit(value)).otherwise(threshold)
    return F.col(score_col) >= threshold
