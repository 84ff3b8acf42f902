"""Exact token counts of texts of any length.

A huge text is encoded in overlapping chunks, so that no encoding holds more than a chunk.
Two neighbouring chunks are spliced where both have a token boundary between a character
that is no white space and a white-space character: the vocabulary's split pattern never
lets a token cross such a place, so the tokens on either side are those of the whole text.
When the overlap has no such place (or the two encodings disagree), the chunk grows and is
encoded again.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paylens.llm.encoders import Encoder
from paylens.llm.text_arrays import in_small_batches

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
STABLE = re.compile(r"\S(?=[ \n])")


def boundaries(encoder: Encoder, text: str) -> np.ndarray:
    """Byte offsets at which the tokens of a text end."""
    return np.cumsum(encoder.sizes[encoder.ids(text)])


def splice(encoder: Encoder, left: str, left_ends: np.ndarray, right: str, overlap: int) -> tuple[int, int, int] | None:
    """A common boundary in the last ``overlap`` characters of ``left``, with which ``right``
    begins: (characters of ``right`` before it, tokens of ``left`` before it, tokens of
    ``right`` before it); None if there is none that is stable."""
    shared = left[len(left) - overlap :]
    base = len(left.encode()) - len(shared.encode())
    right_ends = boundaries(encoder, right)
    places = [m.end() for m in STABLE.finditer(shared)]
    for place in places[len(places) // 2 :] + places[: len(places) // 2]:  # far from the cuts first
        at = len(shared[:place].encode())
        i, j = np.searchsorted(left_ends, base + at), np.searchsorted(right_ends, at)
        if i < len(left_ends) and left_ends[i] == base + at and j < len(right_ends) and right_ends[j] == at:
            return place, int(i) + 1, int(j) + 1
    return None


def count_tokens(encoder: Encoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of the whole text."""
    if len(text) <= chunk + overlap or "<|" in text:  # special tokens may hold any boundary
        return len(encoder.ids(text))
    total, begin, end, wide = 0, 0, chunk, overlap
    while True:
        left = text[begin:end]
        ends = boundaries(encoder, left)
        if end >= len(text):
            return total + len(ends)
        shared = min(wide, len(left))
        found = splice(encoder, left, ends, text[end - shared : end + overlap], shared)
        if found is None:
            wide *= 2
            end = min(len(text), end + wide)
            continue
        place, tokens, _ = found
        total += tokens
        begin = end - shared + place
        end, wide = min(len(text), begin + chunk), overlap


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of every text: (id, n_bytes, n_tokens, over_limit).

    ``tokenizer`` is the path of a byte-level BPE file that every executor can open. Null and
    empty texts have 0 tokens. Repeated ids and texts each keep their row; other columns are
    not read.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType()),
    ])

    def run(batches):
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer)
            sizes, counts = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                sizes.append(len(text.encode()))
                counts.append(count_tokens(encoder, text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts], pa.bool_())], names=schema.names)

    return in_small_batches(docs).select(id_col, text_col).mapInArrow(run, schema)
