"""Word and byte hashes of whole Arrow text columns, as NumPy arrays.

The bytes of an Arrow string column lie in one buffer, so words are found and hashed for
many texts at once, without a Python object per word. Work is cut into segments of a few
MB, which bounds memory whatever the batch or text size is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 2 << 20
BATCH_ROWS = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
# An odd multiplier has an inverse modulo 2**64, so a hash of any byte range follows from
# two prefix sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(lower: bool = False) -> np.ndarray:
    """A fixed random 64-bit code per byte; with ``lower``, A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def separators(kind: str) -> np.ndarray:
    """Which bytes part words: ``space`` (ASCII white space), ``punctuation`` (every ASCII byte
    that is no letter or digit) or ``letters`` (all others and white space, which leaves the
    runs of punctuation)."""
    out = np.zeros(256, dtype=bool)
    if kind == "space":
        out[[32, *range(9, 14)]] = True
    else:
        out[:128] = True
        out[48:58] = out[65:91] = out[97:123] = False
    if kind == "letters":
        out = ~out
        out[[32, *range(9, 14)]] = True
    return out


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges [start, end) of a coded byte segment."""
    n = len(codes)
    powers = np.full(n + 1, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes * powers[:n], out=sums[1:])
    inverse = np.full(n + 1, _INVERSE, dtype=np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, kind: str = "space", lower: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, index of the first word of every row, plus the total)."""
    parts, firsts = separators(kind), []
    codes = byte_codes(lower)
    hashes: list[np.ndarray] = []
    begin, n = 0, len(data)
    while begin < n:
        end = min(begin + SEGMENT_BYTES, n)
        while end < n and not parts[data[end]]:  # never cut a word
            step = np.flatnonzero(parts[data[end : end + 4096]])
            end = end + int(step[0]) if len(step) else min(end + 4096, n)
        piece = data[begin:end]
        inside = ~parts[piece]
        fresh = np.ones(len(piece) + 1, dtype=bool)  # a word can't go on across these places
        fresh[1:-1] = ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        fresh[rows] = True
        starts = np.flatnonzero(inside & fresh[:-1])
        after = np.ones(len(piece), dtype=bool)
        after[:-1] = ~inside[1:] | fresh[1:-1]
        ends = np.flatnonzero(inside & after) + 1
        hashes.append(range_hashes(codes[piece], starts, ends))
        firsts.append(starts + begin)
        begin = end
    words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    places = np.concatenate(firsts) if firsts else np.zeros(0, np.int64)
    return words, np.searchsorted(places, offsets)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; all words as one shingle if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        out = (out ^ words[k : k + len(out)]) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(k + 1)
        out ^= out >> np.uint64(32)
    return mix(out)


def slices(batch: pa.RecordBatch, column: str, limit: int = SEGMENT_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch in runs of rows whose texts take about ``limit`` bytes (one row at least)."""
    _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


class Shared:
    """A bounded object broadcast to the tasks and opened once in each."""

    def __init__(self, spark, value):
        from pyspark import cloudpickle

        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self.opened = None

    def __getstate__(self):
        return {"packed": self.packed, "opened": None}

    def get(self):
        if self.opened is None:
            import pickle

            self.opened = pickle.loads(self.packed.value)
        return self.opened


def in_small_batches(docs):
    """``docs``, whose texts then reach Python a thousand at a time unless the session sets a number.

    Spark's 10,000 rows are made for numbers. So many texts are held several times over, outside the
    heap and in Python, by every task of an executor.
    """
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    return docs


def map_texts(docs, compute, added, text_col: str = "text", keep: list[str] | None = None, also: tuple = ()):
    """``docs`` with columns computed from the texts, in one pass without a shuffle.

    ``compute(texts)`` takes an Arrow array of texts and returns one Arrow array (or list) per
    field of ``added``. ``keep`` names the columns to return, all by default; a kept column
    with the name of an added one is replaced. The values of the columns ``also`` are passed to
    ``compute`` as further Arrow arrays.
    """
    from pyspark.sql import types as T

    names = {f.name for f in added}
    kept = [c for c in dict.fromkeys(docs.columns if keep is None else keep) if c not in names]
    source = kept if text_col in kept else [*kept, text_col]
    schema = T.StructType([*(docs.schema[c] for c in kept), *added])
    at = source.index(text_col)

    def run(batches):
        for whole in batches:
            for batch in slices(whole, text_col):
                arguments = [batch.column(at), *batch.columns[len(source) :]]
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(*arguments)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *new], names=schema.names)

    return in_small_batches(docs).select(*source, *(c.alias(f"argument {k}") for k, c in enumerate(also))).mapInArrow(run, schema)
