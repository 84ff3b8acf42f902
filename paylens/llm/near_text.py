"""Near-duplicate texts: MinHash signatures joined by a multi-index on Hamming distance.

A text's signature is 32 MinHash symbols of 16 bits, cut into 8 chunks. Two signatures that
differ in at most 15 symbols have a chunk with at most one differing symbol (pigeonhole), so
each chunk is indexed once per symbol it may have wrong. Every pair within that distance
shares a key. A pair of similarity 0.8 exceeds it about once in 10,000 times; pairs beyond it
that share a key are compared all the same, which leaves about one miss in a million. The full
shingle sets confirm every link.

Pairs somewhat below the threshold are common in large groups of edited copies. An odd sketch
(the parity of the number of shingles in each of 1024 bins) rules most of them out in the join:
two sketches never differ in more bins than the sets differ in shingles, so no link is lost.

Large groups of copies never give all their pairs. Equal sets are one class. Then each class
is compared with one pivot that it shares keys with, and the confirmed links are merged into
components. After that only pairs across components are left to test, which a group that has
already merged does not have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.storage import Workspace, broadcast_if_small, connected_components
from paylens.llm.text_arrays import map_texts, mix, shingle_hashes, text_buffer, word_hashes

CHUNKS, SYMBOLS = 8, 4  # symbols of a chunk
PRINTS = ["n_shingles", "print1", "print2"]
CHUNK_COLUMNS = [f"chunk{k}" for k in range(CHUNKS)]
PARITY_COLUMNS = [f"parity{k}" for k in range(16)]
PER_PIVOT = 512


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words, firsts = word_hashes(*text_buffer(texts), kind="space")
    return [np.unique(shingle_hashes(words[a:b], size)) for a, b in zip(firsts, firsts[1:])]


def parities(own: np.ndarray) -> np.ndarray:
    """The odd sketch of a set of hashes, as 64-bit words."""
    bins = 64 * len(PARITY_COLUMNS)
    odd = np.bincount((own % np.uint64(bins)).astype(np.int64), minlength=bins) & 1
    return np.packbits(odd.astype(np.uint8)).view("<i8")


def signatures(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """(id, n_shingles, print1, print2, chunk0 .. chunk7, parity0 .. parity15) of every whole
    text. The two prints tell equal sets."""
    count = CHUNKS * SYMBOLS
    odd = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(texts):
        sets = shingle_sets(texts, size)
        least = np.full((len(sets), count), np.uint64(2**64 - 1))
        prints = np.zeros((len(sets), 2), dtype=np.uint64)
        sketches = np.zeros((len(sets), len(PARITY_COLUMNS)), dtype=np.int64)
        for k, own in enumerate(sets):
            for at in range(0, len(own), 4096):
                np.minimum(least[k], (own[at : at + 4096, None] * odd).min(axis=0), out=least[k])
            prints[k] = mix(own).sum(), mix(own ^ odd[0]).sum()
            sketches[k] = parities(own)
        symbols = np.ascontiguousarray((mix(least) >> np.uint64(48)).astype("<u2")).view("<i8")
        return [pa.array([len(s) for s in sets], pa.int64()), *(pa.array(prints[:, k].view(np.int64)) for k in (0, 1)),
                *(pa.array(np.ascontiguousarray(x[:, k])) for x in (symbols, sketches) for k in range(x.shape[1]))]

    added = T.StructType([T.StructField(c, T.LongType()) for c in PRINTS + CHUNK_COLUMNS + PARITY_COLUMNS])
    return map_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), sign, added, "text", ["id"])


def index_keys(classes: DataFrame, *more: str) -> DataFrame:
    """One row per class and index key: every chunk with each of its symbols left out."""
    lane = (1 << 16) - 1
    masks = [~(lane << (16 * k)) & (2**64 - 1) for k in range(SYMBOLS)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keys = [F.xxhash64(F.lit(c * SYMBOLS + k), F.col(f"chunk{c}").bitwiseAND(F.lit(signed[k])))
            for c in range(CHUNKS) for k in range(SYMBOLS)]
    return classes.select("rep", *more, F.posexplode(F.array(*keys)).alias("variant", "key"))


def first_shared_key(left: str, right: str) -> Column:
    """Whether the key at which two signatures meet is the first that they share: a pair is told
    once, not once per key. Symbols are packed 16-bit lanes."""
    low, high = 0x00007FFF7FFF7FFF, 0x0000800080008000  # the top lane apart: sums must not overflow
    counts = []
    for c in CHUNK_COLUMNS:
        x = F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))
        filled = (x.bitwiseAND(F.lit(low)) + F.lit(low)).bitwiseOR(x).bitwiseAND(F.lit(high))
        counts.append(F.bit_count(filled) + (F.shiftrightunsigned(x, 48) != 0).cast("int"))
    variant, first = F.col(f"{left}.variant"), F.lit(False)
    for k in reversed(range(CHUNKS)):
        here = F.floor(variant / SYMBOLS) == k
        first = F.when(counts[k] > 1, first).when(counts[k] == 1, here).otherwise(variant == k * SYMBOLS)
    return first


def may_link(left: str, right: str, percent: int) -> Column:
    """False only for pairs whose sets differ in too many shingles for a link."""
    differing = sum(F.bit_count(F.col(f"{left}.{c}").bitwiseXOR(F.col(f"{right}.{c}"))) for c in PARITY_COLUMNS)
    both = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    return (100 + percent) * differing <= (100 - percent) * both


def confirmed(space: Workspace, pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    The text of a travels once per PER_PIVOT partners, followed by theirs, so neither the
    pairs nor a popular a hold texts many times over.
    """
    pairs = space.store(pairs, "pairs")
    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / PER_PIVOT).alias("n"))
    heads = groups.select(F.col("a").alias("id"), "a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("part"),
                          F.lit(0).alias("kind"))
    tails = pairs.join(groups, "a").select(F.col("b").alias("id"), "a", F.pmod(F.xxhash64("b"), "n").alias("part"), F.lit(1).alias("kind"))
    needed = broadcast_if_small(space.store(heads.union(tails), "needed"))
    placed = texts.join(needed, "id").repartition("a", "part").sortWithinPartitions("a", "part", "kind")

    def compare(batches):
        pivot, own = None, None
        for batch in batches:
            a, part, ids = (batch.column(k).to_pylist() for k in (1, 2, 0))
            out, row = [], 0
            kinds = batch.column(3).to_pylist()
            for start in range(0, batch.num_rows, 256):
                for s in shingle_sets(batch.column(4).slice(start, 256), size):
                    if not kinds[row]:
                        pivot, own = (a[row], part[row]), s
                    elif pivot == (a[row], part[row]):
                        both = len(np.intersect1d(own, s, assume_unique=True))
                        if both and 100 * both >= percent * (len(own) + len(s) - both):
                            out.append((a[row], ids[row]))
                    row += 1
            left, right = zip(*out) if out else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(left, batch.column(1).type), pa.array(right, batch.column(1).type)], names=["a", "b"])

    kind = texts.schema["id"].dataType
    return placed.select("id", "a", "part", "kind", "text").mapInArrow(
        compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row.

    Texts link when their sets of ``shingle_words``-word shingles (A-Z lowered, words parted by
    ASCII white space) have a Jaccard similarity of at least ``percent`` / 100. Shorter texts
    are one shingle; null, empty and blank texts have none and link with nothing. The smallest
    id of a component is kept. Ids are taken to be unique.
    """
    space = Workspace(docs.sparkSession, "near-text")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = space.store(signatures(docs, shingle_words, id_col, text_col), "signatures")
    classes = space.store(signed.where("n_shingles > 0").groupBy(*PRINTS).agg(
        F.min("id").alias("rep"), *(F.first(c).alias(c) for c in CHUNK_COLUMNS + PARITY_COLUMNS)), "classes")

    keys = index_keys(classes)
    pivots = keys.groupBy("key").agg(F.min("rep").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = keys.join(pivots, "key").where("a <> rep").groupBy("a", "rep").agg(F.count("*").alias("n"))
    first = shared.groupBy(F.col("rep").alias("b")).agg(F.max_by("a", F.struct("n", "a")).alias("a"))
    links = space.store(confirmed(space, first.select("a", "b"), texts, shingle_words, percent), "confirmed")
    merged = connected_components(space, links)

    labelled = classes.join(merged.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    labelled = space.store(labelled, "labelled")
    members = index_keys(labelled, "component")
    mixed = members.groupBy("key").agg(
        F.min(F.struct("rep", "component"))["component"].alias("main"), F.min("component").alias("low"),
        F.max("component").alias("high")).where("low < high").select("key", "main")
    sketches = labelled.select("rep", "n_shingles", *CHUNK_COLUMNS, *PARITY_COLUMNS)
    members = space.store(members.join(mixed, "key").join(sketches, "rep"), "members")
    # Every pair across components has a side outside the key's main component.
    x, y = members.where("component <> main").alias("x"), members.alias("y")
    across = (x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.component") != F.col("y.component"))
                     & ((F.col("y.component") == F.col("y.main")) | (F.col("x.rep") < F.col("y.rep")))
                     & may_link("x", "y", percent) & first_shared_key("x", "y"))
              .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct())
    more = space.store(confirmed(space, across, texts, shingle_words, percent), "confirmed")
    space.drop(members)
    if more.take(1):
        merged = connected_components(space, links.union(more))
    final = classes.select(*PRINTS, "rep").join(merged.withColumnRenamed("node", "rep"), "rep", "left").select(
        *PRINTS, F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", *PRINTS).join(final, PRINTS, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
