"""Near-duplicate vectors through an inverted multi-index.

Vectors are scaled to length 1 and cut into halves. Each half has its own codebook, and the
pairs of codes form a grid of cells. A query walks the grid from its own cell outwards in
order of a lower bound of the distance to any vector in the cell: a vector of another code
lies beyond the plane between the two code words. The walk ends when the bound passes the
distance that the similarity allows, so every near neighbour lies in a visited cell and
recall is complete by construction; the exact cosine then decides.

Equal vectors are compared once, as a class with a count. Cells with many members are cut
into blocks, so that no task holds an unbounded cell.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.storage import Workspace, connected_components
from paylens.llm.text_arrays import Shared

SAMPLE = 20_000
PER_CELL = 60
BLOCK = 2048


def codebook(points: np.ndarray, size: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """k-means code words of half vectors."""
    rng = np.random.default_rng(seed)
    points = np.unique(points, axis=0)
    words = points[rng.permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        nearest = (np.sum(words**2, axis=1) - 2 * points @ words.T).argmin(axis=1)
        for k in range(len(words)):
            own = points[nearest == k]
            if len(own):
                words[k] = own.mean(axis=0)
    return np.unique(words, axis=0)


def plane_bounds(halves: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest code, squared lower bound of the distance to the region of every code)."""
    squares = np.sum(words**2, axis=1) - 2 * halves @ words.T
    nearest = squares.argmin(axis=1)
    apart = np.sqrt(np.maximum(np.sum((words[:, None] - words[None]) ** 2, axis=2), 1e-30))
    gap = squares - squares[np.arange(len(halves)), nearest][:, None]
    return nearest, (np.maximum(gap, 0) / (2 * apart[nearest])) ** 2


def visited_cells(first: np.ndarray, second: np.ndarray, reach: float) -> list[tuple[int, int]]:
    """Grid cells whose bounds sum to at most ``reach``, nearest first (multi-sequence order)."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    rows = rows[: np.searchsorted(first[rows], reach, side="right")]
    columns = columns[: np.searchsorted(second[columns], reach, side="right")]
    sums = first[rows][:, None] + second[columns][None]
    i, j = np.nonzero(sums <= reach)
    order = np.argsort(sums[i, j], kind="stable")
    return list(zip(rows[i[order]].tolist(), columns[j[order]].tolist()))


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index connected with every index by the links a - b."""
    roots = np.arange(size)
    while True:
        low = np.minimum(roots[a], roots[b])
        new = roots.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def link_vectors(spark: SparkSession, vectors: DataFrame, similarity: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Rows link when their labels are equal and the cosine of their vectors is at least
    ``similarity``. Rows with a null label or vector, of zero length, with null or non-finite
    components link with nothing and keep themselves. Vectors of different lengths are never
    compared. Ids are taken to be unique; an empty table gives an empty result.
    """
    space = Workspace(spark, "vectors")
    value = F.col(vector_col).cast("array<double>")
    usable = (F.col(label_col).isNotNull() & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists(value, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), value.alias("v"),
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    good = rows.where("usable").withColumn("dim", F.size("v"))
    # Equal vectors are one class, known by its smallest id.
    classes = space.store(good.groupBy("label", "dim", "v").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "classes")
    member = good.join(classes, ["label", "dim", "v"]).select("id", "rep", "copies")
    parts = [_class_links(space, classes.where(F.col("dim") == d), int(d), similarity)
             for (d,) in classes.select("dim").distinct().orderBy("dim").collect()]
    counts = roots = None
    if parts:
        found = parts[0]
        for p in parts[1:]:
            found = found.union(p)
        found = space.store(found, "links")
        counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
        roots = connected_components(space, found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
        member = member.join(counts, "rep", "left").join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    else:
        member = member.withColumn("links", F.lit(0)).withColumn("component", F.col("rep"))
    out = rows.select("id").join(member, "id", "left")
    component = F.coalesce("component", "rep", "id")
    return out.select(F.col("id").alias(id_col), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
                      component.cast("long").alias("component_id"), (F.col("id") == component).alias("kept"))


def _class_links(space: Workspace, classes: DataFrame, dim: int, similarity: float) -> DataFrame:
    """(rep, links, root): counts of linked rows in one block, and a link into its component."""
    spark, half = space.spark, max(1, dim // 2)
    total = classes.count()
    labels = max(1, classes.select("label").distinct().count())
    sample = np.array([r[0] for r in classes.select("v").orderBy(F.xxhash64("rep")).limit(SAMPLE).collect()])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    size = max(1, min(len(sample) // 4, round(math.sqrt(total / labels / PER_CELL))))
    books = Shared(spark, (codebook(sample[:, :half], size), codebook(sample[:, half:], size) if dim > 1 else np.zeros((1, 0))))
    reach = 2 - 2 * similarity + 1e-9

    def visits(batches):
        first, second = books.get()
        for batch in batches:
            v = np.array(batch.column(1).to_pylist(), dtype=float).reshape(batch.num_rows, -1)
            v /= np.linalg.norm(v, axis=1, keepdims=True)
            near1, bound1 = plane_bounds(v[:, :half], first)
            near2, bound2 = plane_bounds(v[:, half:], second)
            row, cell, home = [], [], []
            for k in range(len(v)):
                own = near1[k] * len(second) + near2[k]
                for i, j in visited_cells(bound1[k], bound2[k], reach):
                    row.append(k)
                    cell.append(i * len(second) + j)
                    home.append(cell[-1] == own)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int32())), pa.array(cell, pa.int64()),
                                              pa.array(home, pa.bool_())], names=["rep", "cell", "home"])

    schema = T.StructType([T.StructField("rep", classes.schema["rep"].dataType), T.StructField("cell", T.LongType()),
                           T.StructField("home", T.BooleanType())])
    cells = space.store(classes.select("rep", "v").mapInArrow(visits, schema).join(classes.select("rep", "label"), "rep"), "cells")
    # Both the members of a cell and its visitors are cut into blocks; every pair of blocks is a group.
    sizes = cells.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / BLOCK).alias("members"), F.ceil(F.count("*") / BLOCK).alias("visitors")).where("members > 0")
    placed = cells.join(sizes, ["label", "cell"])
    block = F.xxhash64("rep")
    queries = placed.select("label", "cell", "rep", F.lit(False).alias("member"), F.pmod(block, "visitors").alias("q"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.col("members") - 1)).alias("m"))
    members = placed.where("home").select("label", "cell", "rep", F.lit(True).alias("member"),
                                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("visitors") - 1)).alias("q"),
                                          F.pmod(block, "members").alias("m"))
    grouped = queries.unionByName(members).join(classes.select("rep", "v", "copies"), "rep")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        own = frame["member"].to_numpy()
        v = np.stack(frame["v"].to_numpy()).astype(float)
        norm = np.sqrt(np.einsum("ij,ij->i", v, v))
        q, m = np.flatnonzero(~own), np.flatnonzero(own)
        close = (v[q] @ v[m].T) / (norm[q][:, None] * norm[m]) >= similarity
        reps = frame["rep"].to_numpy()
        close &= reps[q][:, None] != reps[m]
        links = close @ frame["copies"].to_numpy()[m]
        a, b = np.nonzero(close)
        keys, at = np.unique(reps, return_inverse=True)
        roots = local_roots(len(keys), at[q[a]], at[m[b]])
        seen = np.zeros(len(keys), dtype=np.int64)
        np.add.at(seen, at[q], links)
        told = (seen > 0) | (roots != np.arange(len(keys)))
        return pd.DataFrame({"rep": keys[told], "links": seen[told], "root": keys[roots[told]]})

    result = T.StructType([T.StructField("rep", classes.schema["rep"].dataType), T.StructField("links", T.LongType()),
                           T.StructField("root", classes.schema["rep"].dataType)])
    return grouped.groupBy("label", "cell", "q", "m").applyInPandas(compare, result)
