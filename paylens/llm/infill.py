"""Fill-in-the-middle training texts: a text is cut in three at line ends and its middle moved last.

The texts of a batch lie in one byte buffer. Cutting and reordering only moves runs of bytes,
so a difference array holds how far each run moves beyond the one before it, its running sum
gives the new place of every byte, and one scatter writes all texts of the batch. Reading the
same places backwards (a gather) restores the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.text_arrays import map_texts, text_buffer

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK_BYTES = 3
BLOCK = 1 << 20  # bytes moved at once, which bounds the memory that a very long text takes

ADDED = T.StructType([T.StructField("infill", T.StringType()), T.StructField("form", T.StringType()),
                      T.StructField("n_lines", T.LongType()), T.StructField("prefix_chars", T.LongType()),
                      T.StructField("middle_chars", T.LongType())])


def moved(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Blocks of the bytes 0 to ``size`` with their places after the move.

    Run k begins at ``starts[k]`` and moves by ``shifts[k]``; runs may be empty.
    """
    jumps, shift = np.diff(shifts, prepend=0), 0
    for begin in range(0, size, BLOCK):
        end = min(begin + BLOCK, size)
        change = np.zeros(end - begin, dtype=np.int64)
        here = slice(*np.searchsorted(starts, (begin, end)))
        np.add.at(change, starts[here] - begin, jumps[here])
        change[0] += shift
        places = np.cumsum(change)
        shift = places[-1]
        yield slice(begin, end), places + np.arange(begin, end)


def marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, number of the text) of every mark that lies in one text."""
    at = np.flatnonzero(data[: max(0, len(data) - 2)] == PREFIX[0])
    at = at[(data[at + 2] == PREFIX[2]) & np.isin(data[at + 1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])]
    owners = np.searchsorted(offsets, at, side="right") - 1
    whole = at + MARK_BYTES <= offsets[owners + 1]
    return at[whole], owners[whole]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def draws(keys: pa.Array, seed: int) -> np.ndarray:
    """Four unsigned 32-bit numbers per key, from the SHA-256 of "seed:key"."""
    digests = b"".join(hashlib.sha256(f"{seed}:{'' if k is None else k}".encode()).digest() for k in keys.to_pylist())
    return np.frombuffer(digests, dtype=">u4").reshape(-1, 8)[:, :4].astype(np.int64)


def rearrange(texts: pa.Array, drawn: np.ndarray, share: int, suffix_first: int) -> list[pa.Array]:
    """The columns of ADDED for a batch of texts."""
    data, offsets = text_buffer(texts)
    begins, ends = offsets[:-1], offsets[1:]
    sizes = ends - begins
    breaks = np.flatnonzero(data == 10) + 1
    first_break = np.searchsorted(breaks, begins, side="right")
    n_breaks = np.searchsorted(breaks, ends, side="right") - first_break
    open_end = (sizes > 0) & (data[np.maximum(ends - 1, 0)] != 10) if len(data) else np.zeros(len(sizes), dtype=bool)
    n_lines = n_breaks + open_end

    plain = (sizes == 0) | (drawn[:, 2] % 100 >= share)
    plain[marks(data, offsets)[1]] = True
    suffix_leads = drawn[:, 3] % 100 < suffix_first

    cuts = np.sort(drawn[:, :2] % (n_lines + 1)[:, None], axis=1)

    def cut_place(lines: np.ndarray) -> np.ndarray:
        known = np.append(breaks, 0)[np.minimum(first_break + np.maximum(lines, 1) - 1, len(breaks))]
        return np.where(lines == 0, begins, np.where(lines > n_breaks, ends, known))

    one, two = cut_place(cuts[:, 0]), cut_place(cuts[:, 1])
    prefix, middle, suffix = one - begins, two - one, ends - two
    new_offsets = np.append(0, np.cumsum(sizes + np.where(plain, 0, 3 * MARK_BYTES)))
    base = new_offsets[:-1]
    # Places of the three marks, and behind them of the three parts
    p_mark = np.where(suffix_leads, base + MARK_BYTES + suffix, base)
    s_mark = np.where(suffix_leads, base, base + MARK_BYTES + prefix)
    m_mark = base + 2 * MARK_BYTES + prefix + suffix
    starts = np.stack([begins, one, two], axis=1)
    targets = np.stack([p_mark, m_mark, s_mark], axis=1) + MARK_BYTES
    shifts = np.where(plain[:, None], (base - begins)[:, None], targets - starts)

    out = np.empty(new_offsets[-1], dtype=np.uint8)
    for block, places in moved(starts.ravel(), shifts.ravel(), len(data)):
        out[places] = data[block]
    for mark, places in ((PREFIX, p_mark), (SUFFIX, s_mark), (MIDDLE, m_mark)):
        for k, byte in enumerate(mark):
            out[places[~plain] + k] = byte

    inner = np.flatnonzero((data & 0xC0) == 0x80)  # bytes that don't begin a code point
    chars = [b - a - np.searchsorted(inner, b) + np.searchsorted(inner, a) for a, b in ((begins, one), (one, two))]
    form = np.where(plain, "plain", np.where(suffix_leads, "spm", "psm"))
    return [strings(out, new_offsets), pa.array(form, pa.string()), pa.array(n_lines, pa.int64()),
            *(pa.array(c, pa.int64(), mask=plain) for c in chars)]


def put_back(texts: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts as they were before ``rearrange``, from its texts and forms alone."""
    data, offsets = text_buffer(texts)
    form = np.array(forms.fill_null("plain").to_pylist(), dtype=object)
    cut = np.flatnonzero(form != "plain")
    places, owners = marks(data, offsets)
    places = places[form[owners] != "plain"].reshape(-1, 3)  # every cut text holds three marks
    second, third, ends = places[:, 1], places[:, 2], offsets[cut + 1]
    first_part, second_part = places[:, 0] + MARK_BYTES, second + MARK_BYTES
    suffix_leads = form[cut] == "spm"
    prefix_at = np.where(suffix_leads, second_part, first_part)
    prefix = np.where(suffix_leads, third, second) - prefix_at
    suffix_at = np.where(suffix_leads, first_part, second_part)
    middle_at = third + MARK_BYTES

    lengths = np.diff(offsets)
    lengths[cut] -= 3 * MARK_BYTES
    new_offsets = np.append(0, np.cumsum(lengths))
    base = new_offsets[:-1]
    starts = np.repeat(base, 3).reshape(-1, 3)
    sources = np.repeat(offsets[:-1], 3).reshape(-1, 3)
    starts[cut, 1] = base[cut] + prefix
    starts[cut, 2] = starts[cut, 1] + ends - middle_at
    sources[cut] = np.stack([prefix_at, middle_at, suffix_at], axis=1)
    out = np.empty(new_offsets[-1], dtype=np.uint8)
    for block, places in moved(starts.ravel(), (sources - starts).ravel(), len(out)):
        out[block] = data[places]
    return strings(out, new_offsets)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, share: int = 100,
                   suffix_first: int = 50, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with (infill, form, n_lines, prefix_chars, middle_chars).

    A text is cut behind two of its lines, drawn from ``seed`` and the id. ``form`` is "psm" for
    <P>prefix<S>suffix<M>middle, "spm" for <S>suffix<P>prefix<M>middle (``suffix_first`` % of the
    texts), or "plain" for a text left as it is: one beyond ``share`` %, an empty one, or one that
    already holds a mark. Null texts count as empty, a null id as an empty one. Repeated rows are
    cut alike, since the draw depends on the id alone. Very long texts are moved block by block;
    a task needs a few times the bytes of its longest text. Columns of ``docs`` with the names of
    added ones are replaced.
    """
    def compute(texts: pa.Array, ids: pa.Array) -> list[pa.Array]:
        return rearrange(texts, draws(ids, seed), share, suffix_first)

    return map_texts(docs, compute, list(ADDED), text_col, keep, also=(F.col(id_col).cast("string"),))


def restore(docs: DataFrame, text_col: str = "infill", form_col: str = "form", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``restored``, the text before it was cut; null texts become empty ones and
    a null form counts as "plain"."""
    return map_texts(docs, lambda texts, forms: [put_back(texts, forms)], [T.StructField("restored", T.StringType())],
                     text_col, keep, also=(F.col(form_col),))
