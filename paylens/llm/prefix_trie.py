"""The trie of conversation prefixes: which openings are shared, and what caching them saves.

Every conversation is a path from the root, one node per turn. A prefix is known by a 128-bit
digest, the exclusive or of digests of its turns with their positions, so digests of prefixes
are a running aggregate and texts move only once.

Counts of members are plain sums by digest. What a node gathers from its subtree needs the
tree: conversations are dealt to shards with their whole paths, a shard numbers its nodes
without gaps by a minimal perfect hash, keeps their values in flat arrays, and adds them from
the deepest turns upwards through an array of parent slots. Each node's own value enters in
one shard only, that of its smallest member, so adding the shards' results gives the whole
tree, and an opening that most conversations share is spread over all shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.llm.storage import Workspace
from paylens.llm.text_arrays import mix

ROWS_PER_SHARD = 2_000_000
IDS_PER_PIECE = 1 << 16
NODE = ["depth", "high", "low"]


class PerfectSlots:
    """A minimal perfect hash: n distinct digests get the slots 0 to n - 1.

    Each level hashes the digests that are left into twice as many places; those alone in
    their place stay there, the others go on to the next level.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        slots = np.empty(len(high), dtype=np.int64)
        left, taken = np.arange(len(high)), 0
        while len(left):
            places = self._places(high[left], low[left], len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            ranks = np.cumsum(alone) + taken - 1
            self.levels.append((alone, ranks))
            fits = alone[places]
            slots[left[fits]] = ranks[places[fits]]
            taken, left = taken + int(fits.sum()), left[~fits]
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        factor = np.uint64(2 * level + 1)
        mixed = mix(high.view(np.uint64) * factor + mix(low.view(np.uint64) + factor))
        return (mixed % np.uint64(size)).astype(np.int64)

    def of(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Slots of known digests; a digest that isn't the one stored in its slot is an error."""
        slots, left = np.full(len(high), -1), np.arange(len(high))
        for level, (alone, ranks) in enumerate(self.levels):
            places = self._places(high[left], low[left], level, len(alone))
            hit = alone[places]
            slots[left[hit]] = ranks[places[hit]]
            left = left[~hit]
        if len(left) or (self.high[slots] != high).any() or (self.low[slots] != low).any():
            raise KeyError("a prefix without a node")
        return slots


def subtree_sums(table: pa.Table) -> pa.Table:
    """(depth, high, low, n_children, n_leaves, saved) gathered in one shard.

    ``table`` holds the paths of the shard's conversations (``own`` false) and the values of
    the nodes that belong to it (``own`` true). Nodes that gather nothing are left out.
    """
    column = {c: table.column(c).to_numpy() for c in table.column_names}
    own = column["own"].astype(bool)
    paths = {c: column[c][~own] for c in (*NODE, "parent_high", "parent_low")}
    order = np.lexsort((paths["low"], paths["high"], paths["depth"]))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = np.logical_or.reduce([paths[c][order[1:]] != paths[c][order[:-1]] for c in NODE])
    nodes = order[fresh]  # one row of each distinct prefix
    slots = PerfectSlots(paths["high"][nodes], paths["low"][nodes])
    at = slots.of(paths["high"][nodes], paths["low"][nodes])
    depth, parent = np.empty(len(nodes), dtype=np.int64), np.zeros(len(nodes), dtype=np.int64)
    depth[at] = paths["depth"][nodes]
    below = paths["depth"][nodes] > 0
    parent[at[below]] = slots.of(paths["parent_high"][nodes[below]], paths["parent_low"][nodes[below]])

    here = slots.of(column["high"][own], column["low"][own])
    gathered = {}
    for c in ("n_leaves", "saved"):
        gathered[c] = np.zeros(len(nodes), dtype=np.int64)
        gathered[c][here] = column[c][own]
    children = np.zeros(len(nodes), dtype=np.int64)
    np.add.at(children, parent[here[depth[here] > 0]], 1)
    by_depth = np.argsort(depth, kind="stable")
    edges = np.flatnonzero(np.diff(depth[by_depth], prepend=-1))
    for begin, end in reversed(list(zip(edges[1:], [*edges[2:], len(nodes)]))):  # all but the root
        level = by_depth[begin:end]
        for values in gathered.values():
            np.add.at(values, parent[level], values[level])
    some = np.flatnonzero((children > 0) | (gathered["n_leaves"] > 0) | (gathered["saved"] > 0))
    return pa.table({"depth": depth[some], "high": slots.high[some], "low": slots.low[some], "n_children": children[some],
                     "n_leaves": gathered["n_leaves"][some], "saved": gathered["saved"][some]})


def prefix_paths(turns: DataFrame, roster: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv, depth, high, low, parent_high, parent_low, n_bytes, goes_on): every prefix of every
    conversation, the empty one included."""
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    steps = (rows.where("conv is not null").withColumn("depth", F.row_number().over(in_order).cast("long"))
             .select("conv", "depth", F.octet_length("text").cast("long").alias("n_bytes"),
                     *(F.xxhash64(F.lit(seed), "depth", "role", "text").alias(f"{name}_step") for seed, name in enumerate(["high", "low"]))))
    by_turn = Window.partitionBy("conv").orderBy("depth")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paths = (steps.withColumns({c: F.bit_xor(f"{c}_step").over(so_far) for c in ("high", "low")})
             .select("conv", "depth", "high", "low", *(F.col(c).bitwiseXOR(F.col(f"{c}_step")).alias(f"parent_{c}") for c in ("high", "low")),
                     "n_bytes", F.lead("depth").over(by_turn).isNotNull().alias("goes_on")))
    known = rows.select("conv", F.lit(True).alias("spoken"))
    if roster is not None:
        known = known.union(roster.select(F.col(conv_col).cast("long"), F.lit(False)))
    none = F.lit(0).cast("long")
    roots = (known.where("conv is not null").groupBy("conv").agg(F.max("spoken").alias("goes_on"))
             .select("conv", none.alias("depth"), none.alias("high"), none.alias("low"), none.alias("parent_high"),
                     none.alias("parent_low"), none.alias("n_bytes"), "goes_on"))
    return paths.union(roots)


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """NODE and the SHA-256 of the ascending, comma-joined conversations that end there.

    Ids are joined in pieces of a bounded range of ids; a task then feeds the pieces of a node
    to the digest one after the other and never holds them all.
    """
    pieces = (ends.groupBy(*NODE, F.floor(F.col("conv") / IDS_PER_PIECE).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv")), ",").alias("ids")))

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if at != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield table(done)
        if node:
            yield table([(*node, digest.hexdigest())])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                          names=[*NODE, "ends_sha256"])

    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
            .mapInArrow(run, "depth long, high long, low long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, roster: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct conversation prefix, the empty one included.

    conv_id (its smallest member) and depth name a node. parent_conv_id names its parent, at
    depth - 1; n_convs counts the conversations that begin with the prefix, n_children the
    different turns that follow it, n_leaves the ends of its subtree, and saved_tokens the bytes
    that needn't be read again in the subtree when shared prefixes are cached. ends_sha256 is the
    digest of the conversations that end at the node, ascending and joined by commas.

    Turns are ordered by ``turn_col``, nulls first, then by role and text; repeated rows are turns
    of their own. Null roles and texts are empty. ``roster`` may list conversations (in
    ``conv_col``) that have no turns. Rows without a conversation are left out, and no
    conversation at all gives no node. Very long texts are hashed where they lie; a conversation's
    path is handled in one task, at some 100 bytes a turn.
    """
    spark = turns.sparkSession
    space = Workspace(spark, "prefix-trie")
    paths = space.store(prefix_paths(turns, roster, conv_col, turn_col, role_col, text_col), "paths")
    nodes = space.store(paths.groupBy(*NODE, "parent_high", "parent_low", "n_bytes").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("goes_on").alias("goes_on")), "nodes")

    zero = F.lit(0).cast("long")
    place = ["conv", *NODE, "parent_high", "parent_low"]
    dealt = paths.select(*place, F.lit(0).alias("own"), zero.alias("n_leaves"), zero.alias("saved")).union(
        nodes.select(*place, F.lit(1), F.when(F.col("goes_on"), zero).otherwise(1), (F.col("n_convs") - 1) * F.col("n_bytes")))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), paths.count() // ROWS_PER_SHARD)

    def gather(batches):
        held = [b for b in batches if b.num_rows]
        if held:
            yield from subtree_sums(pa.Table.from_batches(held)).to_batches()

    gathered = (dealt.repartition(shards, "conv").drop("conv")
                .mapInArrow(gather, "depth long, high long, low long, n_children long, n_leaves long, saved long")
                .groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved"))))
    ends = digests_of_ends(paths.where("not goes_on"))
    # Many nodes may share a parent: Spark splits such a partition of the last join.
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                           F.col("conv").alias("parent_conv_id"))
    return (nodes.join(gathered, NODE).join(ends, NODE, "left").join(parents, ["depth", "parent_high", "parent_low"], "left")
            .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
