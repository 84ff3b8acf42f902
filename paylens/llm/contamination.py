"""Benchmark passages in a corpus, found by greedy string tiling.

A benchmark item is covered by tiles: runs of words that also stand in the document, taken
longest first and without overlap on either side. The share of the item's words under tiles
stays high when a document holds its passages in another order, which a single longest match
misses. Karp-Rabin hashes of short word runs are the seeds of the matches.

The benchmark is the stated query set: it goes to the tasks in blocks of bounded size, and
the corpus is read once per block without a shuffle.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.storage import free_name
from paylens.llm.text_arrays import Shared, in_small_batches, map_texts, shingle_hashes, slices, text_buffer, word_hashes

BLOCK_CHARS = 16 << 20
FILTER_BITS = 22
# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese.
UNSPACED = r"([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{20000}-\x{3FFFF}])"


def benchmark_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, and the first word of each. Every character of a script that
    has no spaces between words counts as a word."""
    data, offsets = text_buffer(texts)
    if np.isin(data, [0xE0, 0xE1, *range(0xE3, 0xEA), 0xF0]).any():  # first bytes of such characters
        data, offsets = text_buffer(pc.replace_substring_regex(texts, UNSPACED, r" \1 "))
    return word_hashes(data, offsets, kind="punctuation")


def tiles(seeds: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from matching seeds (place in the item, place in the text) of ``size``
    words: tiles (item start, text start, words), longest first, the earliest of equals."""
    runs: list[tuple[int, int, int]] = []
    for i, shift in sorted(((i, j - i) for i, j in seeds), key=lambda x: (x[1], x[0])):
        if runs and runs[-1][1] == shift and runs[-1][0] + runs[-1][2] - size + 1 == i:
            runs[-1] = (runs[-1][0], shift, runs[-1][2] + 1)
        else:
            runs.append((i, shift, size))
    heap = [(-length, i, i + shift, length) for i, shift, length in runs]
    heapq.heapify(heap)
    item_marks: set[int] = set()
    text_marks: set[int] = set()
    found = []
    while heap:
        _, i, j, length = heapq.heappop(heap)
        free = [k for k in range(length) if i + k not in item_marks and j + k not in text_marks]
        if len(free) == length:
            item_marks.update(range(i, i + length))
            text_marks.update(range(j, j + length))
            found.append((i, j, length))
            continue
        start = 0
        for end in range(1, len(free) + 1):  # what is left of the match competes again
            if end == len(free) or free[end] != free[end - 1] + 1:
                if end - start >= size:
                    heapq.heappush(heap, (start - end, i + free[start], j + free[start], end - start))
                start = end
    return found


class BenchmarkIndex:
    """Seeds of a block of benchmark items, looked up by hash."""

    def __init__(self, items: list[tuple[object, str]], size: int):
        self.ids = [i for i, _ in items]
        words, firsts = benchmark_words(pa.array([t for _, t in items], pa.large_string()))
        self.lengths = np.diff(firsts)
        # Items of fewer words than a seed are looked up as a whole.
        short = [(int(n), int(shingle_hashes(words[a:b], size)[0]), k)
                 for k, (a, b, n) in enumerate(zip(firsts, firsts[1:], self.lengths)) if 0 < n < size]
        self.short = {n: {} for n, _, _ in short}
        for n, key, k in short:
            self.short[n].setdefault(key, []).append(k)
        parts = [shingle_hashes(words[a:b], size) if b - a >= size else words[:0] for a, b in zip(firsts, firsts[1:])]
        seeds = np.concatenate(parts) if parts else words
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.item = np.repeat(np.arange(len(items)), [len(p) for p in parts])[order]
        self.place = np.concatenate([np.arange(len(p)) for p in parts] or [np.zeros(0, np.int64)])[order]
        self.known = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.known[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def leaks(self, texts: pa.Array, size: int, coverage: float) -> list[tuple]:
        """(row, item id, words of the item, covered words, tiles, longest tile) of every leak."""
        words, firsts = benchmark_words(texts)
        return self.short_leaks(words, firsts) + self.tiled_leaks(words, firsts, size, coverage)

    def short_leaks(self, words: np.ndarray, firsts: np.ndarray) -> list[tuple]:
        """Short items that stand in a text word by word."""
        found = set()
        for n, items in self.short.items():
            if len(words) >= n:
                runs = shingle_hashes(words, n)
                at = np.flatnonzero(np.isin(runs, np.array(list(items), dtype=np.uint64)))
                row = np.searchsorted(firsts, at, side="right") - 1
                inside = at + n <= firsts[row + 1]
                found |= {(int(r), k, n) for r, key in zip(row[inside], runs[at[inside]]) for k in items[int(key)]}
        return [(r, self.ids[k], n, n, 1, n) for r, k, n in sorted(found)]

    def tiled_leaks(self, words: np.ndarray, firsts: np.ndarray, size: int, coverage: float) -> list[tuple]:
        """Leaks of all other items, by greedy tiling."""
        if len(words) < size or not len(self.seeds):
            return []
        runs = shingle_hashes(words, size)
        maybe = np.flatnonzero(self.known[runs >> np.uint64(64 - FILTER_BITS)])
        row = np.searchsorted(firsts, maybe, side="right") - 1
        maybe, row = (x[maybe + size <= firsts[row + 1]] for x in (maybe, row))  # within one text
        low = np.searchsorted(self.seeds, runs[maybe], side="left")
        count = np.searchsorted(self.seeds, runs[maybe], side="right") - low
        maybe, row, low, count = (x[count > 0] for x in (maybe, row, low, count))
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        row, place = np.repeat(row, count), np.repeat(maybe, count)
        item, start = self.item[at], self.place[at]
        order = np.lexsort((place, start, item, row))
        row, item, start, place = (x[order] for x in (row, item, start, place))
        cuts = np.flatnonzero(np.diff(row, prepend=-1) | np.diff(item, prepend=-1))
        out = []
        for a, b in zip(cuts, [*cuts[1:], len(row)]):
            total = int(self.lengths[item[a]])
            seen = np.unique(start[a:b])
            most = size + int(np.minimum(np.diff(seen), size).sum())  # words under any seed
            if most < coverage * total:
                continue
            found = tiles(list(zip(start[a:b].tolist(), (place[a:b] - firsts[row[a]]).tolist())), size)
            covered = sum(t[2] for t in found)
            if covered >= coverage * total:
                out.append((int(row[a]), self.ids[item[a]], total, covered, len(found), max(t[2] for t in found)))
        return out


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The distinct items in blocks of about BLOCK_CHARS characters, one on the driver at a time."""
    items = benchmark.where(F.length(text_col) > 0).select(id_col, text_col).distinct()
    total = items.agg(F.sum(F.length(text_col))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    for k in range(blocks):
        yield [(r[0], r[1]) for r in items.where(F.pmod(F.xxhash64(text_col), F.lit(blocks)) == k).collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, seed_words: int = 4,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Pairs of a document and a benchmark item of whose words at least ``coverage`` stand under
    tiles of ``seed_words`` words or more.

    Words are compared in lower case without punctuation; in scripts without spaces every
    character is a word. Items of fewer than ``seed_words`` words leak where they stand as a whole,
    so the benchmark shouldn't hold common phrases as items. Null and empty texts and items leak
    nowhere. Repeated documents are each reported. Very long texts are compared whole.
    """
    schema = T.StructType([
        docs.schema[id_col], T.StructField(item_col, benchmark.schema[item_col].dataType),
        T.StructField("item_words", T.LongType()), T.StructField("covered_words", T.LongType()),
        T.StructField("n_tiles", T.LongType()), T.StructField("longest_tile", T.LongType()),
        T.StructField("coverage", T.DoubleType()),
    ])
    spark, out = docs.sparkSession, None

    def scan(index):
        def run(batches):
            for whole in batches:
                for batch in slices(whole, text_col):
                    rows = index.get().leaks(batch.column(1), seed_words, coverage)
                    row, item, total, covered, n, longest = zip(*rows) if rows else [()] * 6
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row, pa.int32())), pa.array(item, item_type),
                         *(pa.array(x, pa.int64()) for x in (total, covered, n, longest)),
                         pa.array([c / t for c, t in zip(covered, total)], pa.float64())], names=schema.names)
        return run

    from pyspark.sql.pandas.types import to_arrow_type

    item_type = to_arrow_type(schema[item_col].dataType)
    for items in benchmark_blocks(benchmark, item_col, text_col):
        index = Shared(spark, BenchmarkIndex(items, seed_words))
        part = in_small_batches(docs).select(id_col, text_col).mapInArrow(scan(index), schema)
        out = part if out is None else out.union(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, seed_words: int = 4,
                  text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item by the measure of ``find_leaks``, decided
    row by row without a shuffle."""
    flag = free_name(docs, "leaks an item")

    def leaking(index):
        def run(texts):
            hit = np.zeros(len(texts), dtype=bool)
            hit[[r[0] for r in index.get().leaks(texts, seed_words, coverage)]] = True
            return [pa.array(hit)]
        return run

    columns = docs.columns
    for items in benchmark_blocks(benchmark, item_col, text_col):
        index = Shared(docs.sparkSession, BenchmarkIndex(items, seed_words))
        added = T.StructType([T.StructField(flag, T.BooleanType())])
        docs = map_texts(docs, leaking(index), added, text_col).where(~F.col(f"`{flag}`")).select(columns)
    return docs
