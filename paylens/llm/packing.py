"""Best-fit packing of token sequences, planned on the histogram of lengths.

Packing looks only at how many pieces there are of each length, never at the pieces: the
histogram has at most ``capacity`` entries whatever the corpus size. The plan says which
places (sequence and offset) the pieces of a length take by their rank; every piece then
finds its place by a join on length and rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.llm.encoders import Encoder
from paylens.llm.storage import Workspace
from paylens.llm.text_arrays import in_small_batches

ROWS_PER_RANK_BLOCK = 20_000


def pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Cut every document (its ids, then ``end_id``) into pieces of at most ``capacity`` ids:
    (id, piece, start, length, ids_crc32). Null texts are empty and give one piece of one id."""
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ])

    def run(batches):
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer)
            rows: list[tuple[int, int, int, int, int]] = []
            for row, value in enumerate(batch.column(1)):
                ids = np.append(encoder.ids(value.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for k, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((row, k, start, len(part), zlib.crc32(part.tobytes())))
            row, *columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int32()))]
                + [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=schema.names)

    return in_small_batches(docs).select(id_col, text_col).mapInArrow(run, schema)


def plan_places(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: rows (length, first rank, ranks, first sequence,
    sequences, offset). Rank r of a length takes sequence ``first + (r - first rank) %
    sequences`` at ``offset + (r - first rank) // sequences * length``.

    Sequences with equal free space are interchangeable, so they are kept as runs of numbers
    per free space, and one row places a whole run.
    """
    runs: dict[int, list[tuple[int, int]]] = {}  # free space -> (first sequence, sequences)
    free: list[int] = []
    rows, opened = [], 0

    def put(space: int, run: tuple[int, int]) -> None:
        if space:
            if space not in runs:
                runs[space] = []
                insort(free, space)
            runs[space].append(run)

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect_left(free, length)
            if at == len(free):  # nothing fits: open as many sequences as the rest fills
                each = capacity // length
                count = max(1, left // each)
                put(capacity, (opened, count))
                opened += count
                continue
            space = free[at]
            first, count = runs[space].pop()
            if not runs[space]:
                del runs[space], free[at]
            each = min(space // length, left)
            if left < count * each:
                used = max(1, left // each)
                put(space, (first + used, count - used))
                count = used
            rows.append((length, rank, count * each, first, count, capacity - space))
            put(space - each * length, (first, count))
            rank, left = rank + count * each, left - count * each
    return rows


def pack(spark: SparkSession, cut: DataFrame, capacity: int = 2048, id_col: str = "doc_id") -> DataFrame:
    """Give every piece a sequence_id and an offset; sequences hold at most ``capacity`` ids
    without gaps. ``cut`` has the columns that ``pieces`` returns; repeated rows are packed
    separately, and an empty table gives an empty result."""
    space = Workspace(spark, "packing")
    # Ranks must not change when a lost task runs again, so the pieces and their blocks are stored.
    cut = space.store(cut.withColumn("_spread", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    blocks = 1 + max(counts.values(), default=0) // ROWS_PER_RANK_BLOCK
    cut = cut.withColumn("_block", F.pmod(F.xxhash64("_spread"), F.lit(blocks)))
    sizes = cut.groupBy("length", "_block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(_order("length", "_block")) - F.col("n")
    ranked = (cut.withColumn("_in_block", F.row_number().over(_order(["length", "_block"], "_spread")) - 1)
              .join(sizes.select("length", "_block", before.alias("_before")), ["length", "_block"])
              .withColumn("_rank", F.col("_before") + F.col("_in_block")))
    names = ["length", "first_rank", "ranks", "first_sequence", "sequences", "first_offset"]
    plan = spark.createDataFrame(plan_places(counts, capacity), ", ".join(f"{n} long" for n in names))
    nth = F.col("_rank") - F.col("first_rank")
    return (ranked.join(plan, "length").where((nth >= 0) & (nth < F.col("ranks")))
            .select(id_col, "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + nth % F.col("sequences")).alias("sequence_id"),
                    (F.col("first_offset") + F.floor(nth / F.col("sequences")) * F.col("length")).alias("offset")))


def _order(parts, by: str):
    from pyspark.sql import Window

    return Window.partitionBy(parts).orderBy(by)
