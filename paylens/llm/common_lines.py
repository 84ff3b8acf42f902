"""Removal of lines that many documents share, with an index that grows batch by batch.

The index counts for every line the documents that hold it, and knows the largest of their
ids, which keeps the line. It is a set of sorted runs in levels: each batch of documents adds
one run, and a level that is full is merged into one run of the next. Runs are bucketed by
line, so a new batch meets them by merge joins that move only the batch. Lines that a run has
already settled (enough documents, and a larger id than any of the batch) are left out of the
batch's own run, so the runs don't gather the same common lines again.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.storage import Workspace, broadcast_if_small
from paylens.llm.text_arrays import map_texts, slices


def line_keys(text: str | None, least_chars: int) -> list[bytes | None]:
    """A 128-bit digest for each line of a text, None for lines that are too short.

    White space at both ends and the case of A-Z don't count; only ASCII is meant by both.
    """
    keys: list[bytes | None] = []
    for line in (text or "").encode().split(b"\n"):
        line = line.strip().lower()
        long = len(line) >= least_chars and (line.isascii() or len(line.decode()) >= least_chars)
        keys.append(hashlib.blake2b(line, digest_size=16).digest() if long else None)
    return keys


def document_lines(docs: DataFrame, id_col: str, text_col: str, least_chars: int) -> DataFrame:
    """(line, id): each long line of each document once."""
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    schema = T.StructType([T.StructField("line", T.BinaryType()), ids.schema["id"]])

    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                found = [{k for k in line_keys(t, least_chars) if k} for t in batch.column(1).to_pylist()]
                rows = [n for n, keys in enumerate(found) for _ in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for keys in found for k in keys], pa.binary()), batch.column(0).take(pa.array(rows, pa.int64()))],
                    names=["line", "id"])

    return ids.mapInArrow(run, schema)


class LineRuns:
    """(line, docs, last): how many documents hold a line, and the largest of their ids.

    Batches may come in any order; the larger their ids, the earlier they settle lines.
    """

    def __init__(self, space: Workspace, least_docs: int = 5, per_level: int = 3):
        self.space, self.least_docs, self.per_level = space, least_docs, per_level
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """One run from the (line, id) rows of new documents."""
        batch = lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("id").alias("last"))
        for run in self.runs():
            settled = run.where(F.col("docs") >= self.least_docs).select("line", F.col("last").alias("larger"))
            batch = batch.join(settled, (batch["line"] == settled["line"]) & (settled["larger"] > batch["last"]), "left_anti")
        self.levels[0].append(self.space.store_sorted(batch, "line_run", "line"))
        self._compact()

    def _compact(self) -> None:
        for k, level in enumerate(self.levels):
            if len(level) >= self.per_level:
                merged = self.space.store_sorted(self._merged(level), "line_run", "line")
                for run in level:
                    self.space.drop(run)
                self.levels[k] = []
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(merged)

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.union, [self.space.files_of(run) for run in runs])
        return rows.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def common(self) -> DataFrame:
        """(line, last) of the lines that enough documents hold."""
        return self._merged(self.runs()).where(F.col("docs") >= self.least_docs).select("line", "last")


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = 40,
                      least_docs: int = 5, batches: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with (kept_text, n_lines, n_dropped): texts without the lines of ``least_chars``
    characters or more that ``least_docs`` documents or more hold, except in the document with
    the largest id that holds them.

    Lines are parted by the line feed. Ids are numbers; the documents enter the index in
    ``batches`` parts, the largest ids first. A null text is one empty line. Rows without an id
    keep all their lines and count for none. Rows that repeat an id count as documents of their
    own, and all rows of the largest id keep the line. A document is handled as a whole in one
    task, however long it is. Columns of ``docs`` with the names of added ones are replaced.
    """
    space = Workspace(docs.sparkSession, "common-lines")
    lines = space.store(document_lines(docs, id_col, text_col, least_chars), "lines")
    index = LineRuns(space, least_docs)
    cuts = sorted(set(lines.approxQuantile("id", [k / batches for k in range(1, batches)], 0.02)), reverse=True)
    for upper, lower in zip([None, *cuts], [*cuts, None]):
        part = lines if upper is None else lines.where(F.col("id") <= upper)
        index.add(part if lower is None else part.where(F.col("id") > lower))

    # A line that very many documents hold meets its one row by broadcast, or, if there are too
    # many common lines for that, in a shuffle whose skewed partitions Spark splits.
    common = broadcast_if_small(space.store(index.common(), "common"))
    dropped = (lines.join(common, "line").where("id <> last")
               .groupBy(F.col("id").alias("id of lines")).agg(F.collect_set("line").alias("lines to drop")))

    def compute(texts: pa.Array, drops: pa.Array) -> list[pa.Array]:
        kept, n_lines, n_dropped = [], [], []
        for text, drop in zip(texts.to_pylist(), drops.to_pylist()):
            text = text or ""
            rest, total = text, text.count("\n") + 1
            left = total
            if drop:
                gone = set(drop)
                stay = [line for line, key in zip(text.split("\n"), line_keys(text, least_chars)) if key not in gone]
                rest, left = "\n".join(stay), len(stay)
            kept.append(rest)
            n_lines.append(total)
            n_dropped.append(total - left)
        return [pa.array(kept, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]

    added = [T.StructField("kept_text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
    joined = docs.join(dropped, docs[id_col] == dropped["id of lines"], "left")
    return map_texts(joined, compute, added, text_col, docs.columns if keep is None else keep, also=(F.col("lines to drop"),))
