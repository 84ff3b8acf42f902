"""Tables, stored intermediate results and connected components shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Workspace:
    """Intermediate tables in the session's shared checkpoint folder.

    A stored table cuts the lineage: when an executor is lost, its tasks read the files again.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = scratch_path(spark, name)
        self.made: list[tuple[DataFrame, str]] = []
        self.tables: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{len(self.made):03d}-{name}"
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.made.append((stored, path))
        return stored

    def store_sorted(self, df: DataFrame, name: str, key: str) -> DataFrame:
        """As ``store``, but in buckets by ``key`` and sorted within each. Joins on the key read
        this table in place: only the other side is exchanged."""
        path = f"{self.path}/{len(self.made):03d}-{name}"
        table = f"{name}_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
        stored = self.spark.table(table)
        self.made.append((stored, path))
        self.tables[path] = table
        return stored

    def files_of(self, df: DataFrame) -> DataFrame:
        """A stored table read as plain files. Unions need this: Spark 4.1 takes a union of
        bucketed tables for bucketed too, and then sums keys in the wrong place."""
        path = next(path for stored, path in self.made if stored is df)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Delete the files of a table that this workspace stored and nothing reads any more."""
        for stored, name in self.made:
            if stored is df:
                if name in self.tables:
                    self.spark.sql(f"DROP TABLE IF EXISTS {self.tables.pop(name)}")
                path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """A stored table marked for broadcast when it has at most ``rows`` narrow rows; beyond that
    Spark joins it by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def connected_components(space: Workspace, edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node reachable.

    ``edges`` has the columns a and b. Each round points neighbours at the smallest node
    known around them (alternating large-star and small-star steps), which takes a number of
    rounds logarithmic in the length of chains. Every step is an aggregate and a join on node
    ids; a node with very many edges only meets them as join rows that Spark can split.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    def summary(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = space.store(links, "links")
    before = summary(links)
    while before[0]:
        both = links.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                              F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.*")
        large = (both.join(smallest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # small star: every node and its smaller neighbours point at the smallest of them
        low = smallest(large)
        small = (large.join(low, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("u").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
            .where("a <> b").distinct())
        now = space.store(small, "links")
        after = summary(now)
        space.drop(links)
        links = now
        if after == before:
            break
        before = after
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return roots.union(roots.select("component", "component").distinct())
