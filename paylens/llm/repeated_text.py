"""Removal of passages that an earlier document already holds, byte by byte.

A byte goes when a string of ``least`` bytes around it also starts in a document with a
smaller id. The strings are compared through the Burrows-Wheeler order of text fragments:

1. Every string of ``least`` bytes is filed under its minimizer, the 20-byte piece with the
   smallest hash. Equal strings have equal minimizers, so a minimizer that only one document
   has needs no comparison.
2. The fragments under shared minimizers meet in partitions. There the order of all suffixes
   of a collection of fragments is built column by column: each round inserts one more symbol
   of every fragment, from the last to the first, by one stable pass over the transform so
   far. A fragment has at most 81 bytes, so there are at most 82 rounds, however long the
   documents are. Neighbours with a common prefix of ``least`` bytes are repeats.
3. Every document joins its repeats and drops the bytes they cover.

Documents are dealt by id once; both later joins read that same exchange.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.text_arrays import _BASE, _INVERSE, byte_codes, mix, slices, text_buffer

PIECE = 20
MOST_WINDOWS = 32  # of a fragment
BYTES_PER_PARTITION = 48 << 20  # of texts, whose minimizers one task compares
FRAGMENT_SHARE = 6  # fragments take more memory, so they are dealt to as many times more tasks
COLLECTION_BYTES = 2 << 20


def fragments(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(minimizer, row, first byte, bytes) of the fragments that hold every string of ``least``
    bytes of every text exactly once."""
    n, span = len(data), least - PIECE + 1
    if n < least:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
    powers = np.full(n, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(byte_codes()[data] * powers, out=sums[1:])
    powers = np.full(n - PIECE + 1, _INVERSE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    low = mix((sums[PIECE:] - sums[:-PIECE]) * powers)
    width = 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
    ends = np.minimum(offsets[1:] - least + 1, len(low))
    valid = np.zeros(len(low) + 1, dtype=np.int8)
    own = ends > offsets[:-1]
    np.add.at(valid, offsets[:-1][own], 1)
    np.add.at(valid, ends[own], -1)
    inside = np.cumsum(valid[:-1]) > 0
    fresh = np.ones(len(low), dtype=bool)
    fresh[1:] = (low[1:] != low[:-1]) | ~inside[:-1]
    fresh[offsets[:-1][own]] = True
    starts = np.flatnonzero(fresh & inside)
    stops = np.minimum(np.append(starts[1:], len(low)), ends[np.searchsorted(offsets, starts, side="right") - 1])
    counts = (stops - starts + MOST_WINDOWS - 1) // MOST_WINDOWS  # periodic texts have endless runs
    first = np.repeat(starts, counts) + MOST_WINDOWS * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
    windows = np.minimum(np.repeat(stops, counts) - first, MOST_WINDOWS)
    return low[first], np.searchsorted(offsets, first, side="right") - 1, first, windows + least - 1


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of all suffixes of a collection of fragments in sorted order.

    ``text`` holds every fragment behind a zero byte, ``ends`` the place after each. Round k
    knows the order of all suffixes of up to k symbols. The symbol before each suffix is the
    transform; sorting by it alone, stably, gives the order of the suffixes one longer.
    """
    order = ends.copy()
    while True:
        before = text[order - 1]
        alive = np.flatnonzero(before)  # the others are whole fragments
        longer = order[alive[np.argsort(before[alive], kind="stable")]] - 1
        if len(longer) + len(ends) == len(order):
            return longer
        order = np.concatenate([ends, longer])


def earliest_owner(parts: list[np.ndarray], owners: np.ndarray, least: int) -> list[np.ndarray]:
    """For each string of ``least`` bytes in every fragment, the smallest owner of any fragment
    that holds it too."""
    sizes = np.array([len(p) for p in parts])
    # Zero parts fragments, so other bytes move up by one; byte 255 never occurs in UTF-8.
    text = np.zeros(int(sizes.sum()) + len(parts), dtype=np.uint8)
    starts = np.cumsum(sizes + 1) - sizes
    for p, s in zip(parts, starts):
        text[s : s + len(p)] = p + 1
    order = suffix_order(text, starts + sizes)
    whose = np.searchsorted(starts, order, side="right") - 1
    long = starts[whose] + sizes[whose] - order >= least
    order, whose = order[long], whose[long]
    words = np.lib.stride_tricks.sliding_window_view(text, least)
    fresh = np.ones(len(order), dtype=bool)
    for at in range(1, len(order), 1 << 16):
        to = min(at + (1 << 16), len(order))
        fresh[at:to] = (words[order[at:to]] != words[order[at - 1 : to - 1]]).any(axis=1)
    groups = np.flatnonzero(fresh)
    smallest = np.minimum.reduceat(owners[whose], groups) if len(groups) else owners[:0]
    result = np.zeros(len(text), dtype=np.int64)
    result[order] = np.repeat(smallest, np.diff(np.append(groups, len(order))))
    return [result[s : s + n - least + 1] for s, n in zip(starts, sizes)]


def repeats(minimizers: np.ndarray, ids: np.ndarray, places: np.ndarray, sizes: np.ndarray, data: np.ndarray,
            least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, start, end) of the byte ranges of these fragments that smaller ids hold too."""
    cuts = np.cumsum(sizes) - sizes
    raw = data.tobytes()
    known: dict[tuple[int, bytes], int] = {}
    kind = np.fromiter((known.setdefault((m, raw[c : c + s]), len(known))
                        for m, c, s in zip(minimizers.tolist(), cuts.tolist(), sizes.tolist())), np.int64, len(sizes))
    owners = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(owners, kind, ids)
    later = ids > owners[kind]  # an earlier document has the whole fragment
    out = [(ids[later], places[later], places[later] + sizes[later])]
    # Owners of a fragment are compared with the other fragments of its minimizer.
    keys = np.array([k[0] for k in known], dtype=np.uint64)
    order = np.argsort(keys, kind="stable")
    heads = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    counts = np.diff(np.append(heads, len(order)))
    texts = [np.frombuffer(k[1], np.uint8) for k in known]
    first = np.flatnonzero(~later)
    place = np.zeros(len(known), dtype=np.int64)
    batch: list[int] = []
    size = 0

    def compare(members: list[int]) -> None:
        for k, low in zip(members, earliest_owner([texts[m] for m in members], owners[members], least)):
            hit = np.flatnonzero(np.diff(np.concatenate([[0], low < owners[k], [0]]).astype(np.int8)))
            found[k] = [(a, b + least - 1) for a, b in zip(hit[::2].tolist(), hit[1::2].tolist())]

    found: dict[int, list[tuple[int, int]]] = {}
    for head, count in zip(heads[counts > 1].tolist(), counts[counts > 1].tolist()):
        members = order[head : head + count].tolist()
        batch += members
        size += sum(len(texts[m]) for m in members)
        if size > COLLECTION_BYTES:
            compare(batch)
            batch, size = [], 0
    if batch:
        compare(batch)
    extra = [(ids[o], places[o] + a, places[o] + b) for o in first.tolist() for a, b in found.get(int(kind[o]), ())]
    if extra:
        out.append(tuple(np.array(x, dtype=np.int64) for x in zip(*extra)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _binary(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def remove_repeats(docs: DataFrame, least: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) for every row; texts are UTF-8 bytes.

    Ids are unique integers. Null and empty texts have nothing to remove, and texts shorter
    than ``least`` bytes neither lose nor prove anything.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(12, 1 + total // BYTES_PER_PARTITION)

    groups = parts * FRAGMENT_SHARE

    def target(minimizers: np.ndarray, count: int) -> np.ndarray:
        return (mix(minimizers) % np.uint64(count)).astype(np.int64)

    def minimizers(batches):
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                low, row, _, _ = fragments(*text_buffer(batch.column(1)), least)
                order = np.lexsort((low, row, part := target(low, parts)))
                low, row, part = low[order], row[order], part[order]
                new = np.ones(len(low), dtype=bool)
                new[1:] = (low[1:] != low[:-1]) | (row[1:] != row[:-1])
                low, row, part = low[new], row[new], part[new]
                ids = np.asarray(batch.column(0))
                cuts = np.searchsorted(part, np.arange(parts + 1))
                out = []
                for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        heads = np.flatnonzero(np.append(True, row[a + 1 : b] != row[a : b - 1]))
                        out.append((p, _binary(ids[row[a:b][heads]]), _binary(np.diff(np.append(heads, b - a)).astype("<i4")),
                                    _binary(low[a:b].view(np.uint8).reshape(-1, 8)[:, :6])))
                columns = list(zip(*out)) or [()] * 4
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                                                 names=["part", "ids", "counts", "codes"])

    def shared(batches):
        ids, codes = [], []
        for batch in batches:
            for i, c, m in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                ids.append(np.repeat(np.frombuffer(i, "<i8"), np.frombuffer(c, "<i4")))
                wide = np.zeros((len(m) // 6, 8), dtype=np.uint8)
                wide[:, :6] = np.frombuffer(m, np.uint8).reshape(-1, 6)
                codes.append(wide.view("<u8").ravel())
        if not ids:
            return
        ids, codes = np.concatenate(ids), np.concatenate(codes)
        order = np.argsort(codes, kind="stable")
        same = codes[order][1:] == codes[order][:-1]
        hit = order[np.append(same, False) | np.append(False, same)]
        hit = hit[np.argsort(ids[hit], kind="stable")]
        heads = np.flatnonzero(np.append(True, ids[hit][1:] != ids[hit][:-1])) if len(hit) else []
        for at in range(0, len(heads), 4096):
            own = [*heads[at : at + 4097], *([len(hit)] if at + 4096 >= len(heads) else [])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit[own[:-1]]], pa.int64()), pa.array([_binary(codes[hit[a:b]]) for a, b in zip(own, own[1:])], pa.binary())],
                names=["id", "codes"])

    def shared_fragments(batches):
        for whole in batches:
            for batch in slices(whole.filter(whole.column(2).is_valid()), "text", 4 << 20):
                data, offsets = text_buffer(batch.column(1))
                low, row, first, size = fragments(data, offsets, least)
                wanted = [np.frombuffer(b"".join(c), "<u8") for c in batch.column(2).to_pylist()]
                short = low & np.uint64((1 << 48) - 1)
                cuts = np.searchsorted(row, np.arange(batch.num_rows + 1))
                keep = np.concatenate([np.isin(short[a:b], w) for a, b, w in zip(cuts, cuts[1:], wanted)] or [np.zeros(0, bool)])
                low, row, first, size = (x[keep] for x in (low, row, first, size))
                order = np.argsort(part := target(low, groups), kind="stable")
                low, row, first, size, part = (x[order] for x in (low, row, first, size, part))
                ids, cuts, out = np.asarray(batch.column(0)), np.searchsorted(part, np.arange(groups + 1)), []
                for p, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if b > a:
                        n = size[a:b]
                        at = np.repeat(first[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
                        out.append((p, _binary(low[a:b]), _binary(ids[row[a:b]]), _binary(first[a:b] - offsets[row[a:b]]), _binary(n.astype(np.uint8)), pa.compress(_binary(data[at]), "zstd", asbytes=True), int(n.sum())))
                columns = list(zip(*out)) or [()] * 7
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:6]), pa.array(columns[6], pa.int64())],
                    names=["part", "codes", "ids", "places", "sizes", "data", "n_data"])

    def ranges(batches):
        columns: list[list[bytes]] = [[], [], [], [], []]
        for batch in filter(len, batches):
            for k in range(5):
                columns[k] += batch.column(k + 1).to_pylist()
            columns[4][-batch.num_rows :] = [pa.decompress(d, n, "zstd", asbytes=True)
                                             for d, n in zip(columns[4][-batch.num_rows :], batch.column(6).to_pylist())]
        if not columns[0]:
            return
        code, owner, place, size, data = (np.frombuffer(b"".join(c), t) for c, t in zip(columns, ("<u8", "<i8", "<i8", np.uint8, np.uint8)))
        ids, start, end = repeats(code, owner, place, size.astype(np.int64), data, least)
        order = np.argsort(ids, kind="stable")
        ids, both = ids[order], np.stack([start[order], end[order]], axis=1)
        heads = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, int)
        stops = np.append(heads[1:], len(ids))
        yield pa.RecordBatch.from_arrays([pa.array(ids[heads], pa.int64()), pa.array([_binary(both[a:b]) for a, b in zip(heads, stops)], pa.binary())],
                                         names=["id", "ranges"])

    def cut(batches):
        for batch in batches:
            out = []
            for text, own in zip(batch.column(1), batch.column(2)):
                raw = (text.as_py() or "").encode()
                found = np.frombuffer(b"".join(own.as_py() or ()), "<i8").reshape(-1, 2)
                kept, at, removed, spans = [], 0, 0, 0
                if len(found):
                    found = found[np.argsort(found[:, 0], kind="stable")]
                    reach = np.maximum.accumulate(found[:, 1])
                    new = np.append(True, found[1:, 0] > reach[:-1])
                    for a, b in zip(found[new, 0].tolist(), reach[np.append(new[1:], True)].tolist()):
                        kept.append(raw[at:a])
                        at, removed, spans = b, removed + b - a, spans + 1
                kept.append(raw[at:])
                out.append((len(raw), removed, spans, hashlib.sha256(b"".join(kept)).hexdigest()))
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                             names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    def gathered(found: DataFrame, column: str) -> DataFrame:
        return found.groupBy("id").agg(F.collect_list(column).alias(column))

    codes = (rows.mapInArrow(minimizers, "part int, ids binary, counts binary, codes binary")
             .repartitionById(parts, F.col("part")).mapInArrow(shared, "id long, codes binary"))
    # Two left joins, so that the texts are dealt out once and both joins read that exchange.
    met = (rows.join(gathered(codes, "codes"), "id", "left").select("id", "text", "codes")
           .mapInArrow(shared_fragments, "part int, codes binary, ids binary, places binary, sizes binary, data binary, n_data long")
           .repartitionById(groups, F.col("part")).mapInArrow(ranges, "id long, ranges binary"))
    out = rows.join(gathered(met, "ranges"), "id", "left").select("id", "text", "ranges")
    return out.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_col)
