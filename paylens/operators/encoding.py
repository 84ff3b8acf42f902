"""Smoothed target-rate encodings of pickup zone, drop-off zone and directed route.

All encoders use (s + m * prior) / (n + m) and give unseen keys the prior.

* :func:`target_encode` fits one cash-rate table per key kind on card and cash rows.
* :class:`ZoneRateEncoder` is the three-class ``pyspark.ml`` stage used inside the
  training pipeline: one rate per key and class, omitting the first class. Its lookup
  is stored with the model, so a saved pipeline scores new rows on its own.
* :func:`target_encode_oof` encodes every row from the other folds only: per (key, fold)
  counts are subtracted from the key totals, so there is one aggregate and one join for
  all key kinds and no loop over folds. The prior is out-of-fold too.

Lookup tables are bounded by the zone domain (zones and zone pairs); joins against them
are plain joins, which adaptive execution turns into broadcast joins once it has
measured their size, and skew handling covers hot zones otherwise.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.features import route_key
from paylens.operators.cleaning import CARD_CASH_SQL, CLEAN_TRIPS_SQL
from paylens.session import scratch_path
from paylens.trips import SMOOTHING_M

KINDS = ("pu", "do", "route")


def key_column(kind: str, pu: str = "PULocationID", do: str = "DOLocationID") -> Column:
    """The text key of a kind: zone id in decimal, or 'PU_DO' for a route."""
    if kind == "pu":
        return F.col(pu).cast("string")
    if kind == "do":
        return F.col(do).cast("string")
    if kind == "route":
        return route_key(pu, do)
    raise ValueError(f"unknown key kind {kind}")


def smoothed(s: Column, n: Column, prior: Column, m: float) -> Column:
    return (s + F.lit(float(m)) * prior) / (n + F.lit(float(m)))


# ---------------------------------------------------------------- binary cash-rate table

def target_encode(card_cash: DataFrame, m: float = SMOOTHING_M, target: str = "is_cash") -> DataFrame:
    """Lookup rows (kind, key, n, cash, te) plus a null-key row per kind for unseen keys."""
    y = F.col(target).cast("long")
    long = card_cash.select(y.alias("y"), F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), key_column(k).alias("key")) for k in KINDS])))
    stats = long.groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("cash"))
    prior = F.sum("cash").over(_by("kind")) / F.sum("n").over(_by("kind"))
    with_prior = stats.withColumn("_prior", prior)
    seen = with_prior.select("kind", "key", "n", "cash", smoothed(F.col("cash"), F.col("n"), F.col("_prior"), m).alias("te"))
    unseen = with_prior.groupBy("kind").agg(F.first("_prior").alias("te")).select(
        "kind", F.lit(None).cast("string").alias("key"), F.lit(0).cast("bigint").alias("n"),
        F.lit(0).cast("bigint").alias("cash"), "te")
    return seen.select("kind", "key", F.col("n").cast("bigint"), F.col("cash").cast("bigint"), "te").unionByName(unseen)


def _by(*cols):
    from pyspark.sql import Window
    return Window.partitionBy(*cols)


def apply_target_encoding(df: DataFrame, table: DataFrame, drop_ids: bool = True) -> DataFrame:
    """Add pu_te, do_te and route_te from a :func:`target_encode` table.

    No row is lost: keys that the table lacks get the prior of their kind, which is null when
    the table was fitted on no rows at all.
    """
    priors = {r["kind"]: r["te"] for r in table.filter(F.col("key").isNull()).select("kind", "te").collect()}
    out = df
    for kind in KINDS:
        rates = table.filter((F.col("kind") == kind) & F.col("key").isNotNull()).select(
            F.col("key").alias(f"_{kind}_key"), F.col("te").alias(f"_{kind}_te"))
        out = (out.withColumn(f"_{kind}_key", key_column(kind)).join(rates, f"_{kind}_key", "left")
               .withColumn(f"{kind}_te", F.coalesce(F.col(f"_{kind}_te"), F.lit(priors.get(kind)).cast("double")))
               .drop(f"_{kind}_key", f"_{kind}_te"))
    return out.drop("PULocationID", "DOLocationID") if drop_ids else out


# ---------------------------------------------------------------- out-of-fold encoding

def target_encode_oof(rows: DataFrame, m: float = SMOOTHING_M, target: str = "is_cash",
                      fold: str = "fold") -> DataFrame:
    """pu_te, do_te, route_te for each row from the rows of the other folds only.

    Rows and cash rows are counted once per (pickup zone, drop-off zone, fold). Sums of these
    counts give the totals of every key outside each fold, and one table with the three encodings
    per route and fold. It is bounded by the zone domain times the folds and is broadcast, so the
    rows are never shuffled.
    """
    pair = ["PULocationID", "DOLocationID", fold]
    cells = rows.groupBy(*pair).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(target).cast("long")).alias("_s"))

    def outside(*key: str) -> tuple[Column, Column]:
        """Rows and cash rows of the same key in all other folds."""
        every, own = _by(*key or [F.lit(1)]), _by(*key, fold)
        return tuple(F.sum(c).over(every) - F.sum(c).over(own) for c in ("_n", "_s"))

    n, s = outside()
    table = cells.withColumn("_prior", F.try_divide(s, n))
    for kind, key in (("pu", pair[:1]), ("do", pair[1:2]), ("route", pair[:2])):
        n, s = outside(*key)
        known = F.lit(True)
        for c in key:
            known = known & F.col(c).isNotNull()
        table = table.withColumn(f"{kind}_te", F.when(known & (n > 0), smoothed(s, n, F.col("_prior"), m)).otherwise(F.col("_prior")))
    names = [f"_key{i}" for i in range(len(pair))]
    table = table.select(*[F.col(c).alias(k) for c, k in zip(pair, names)], *[f"{kind}_te" for kind in KINDS])
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(pair, names)]
    return rows.join(F.broadcast(table), same).select(
        fold, *[c for c in rows.columns if c != fold], *[f"{kind}_te" for kind in KINDS])


# ---------------------------------------------------------------- three-class pipeline stage

class _EncoderParams(Params):
    puCol = Param(Params._dummy(), "puCol", "pickup zone column", TypeConverters.toString)
    doCol = Param(Params._dummy(), "doCol", "drop-off zone column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "integer class column", TypeConverters.toString)
    smoothing = Param(Params._dummy(), "smoothing", "smoothing weight m", TypeConverters.toFloat)
    dropIds = Param(Params._dummy(), "dropIds", "drop the zone id columns", TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(puCol="PULocationID", doCol="DOLocationID", labelCol="label", smoothing=SMOOTHING_M,
                         dropIds=True)


class ZoneRateEncoder(Estimator, _EncoderParams, MLWritable, MLReadable):
    """Fit per-class smoothed rates of pickup zone, drop-off zone and route.

    The first sorted class is omitted (its rate is implied). Output columns are
    ``{pu,do,route}_te_{c}``; unseen keys get the class prior.
    """

    @keyword_only
    def __init__(self, *, puCol="PULocationID", doCol="DOLocationID", labelCol="label", smoothing=SMOOTHING_M,
                 dropIds=True):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ZoneRateEncoderModel":
        spark = dataset.sparkSession
        table = multiclass_rates(dataset, self.getOrDefault("labelCol"), self.getOrDefault("smoothing"),
                                 self.getOrDefault("puCol"), self.getOrDefault("doCol"))
        path = scratch_path(spark, "zone_rates")
        table.write.mode("overwrite").parquet(path)
        model = ZoneRateEncoderModel()
        model._set(**{p.name: self.getOrDefault(p) for p in self.params if self.isDefined(p)})
        return model.set_lookup(spark, path)

    def write(self):
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls):
        return DefaultParamsReader(cls)


def multiclass_rates(df: DataFrame, label: str = "label", m: float = SMOOTHING_M, pu: str = "PULocationID",
                     do: str = "DOLocationID") -> DataFrame:
    """Lookup rows (kind, key, class, n, k, te); classes after the first sorted one.

    One extra row per (kind, class) with a null key holds the prior for unseen keys.
    """
    y = F.col(label).cast("int")
    classes = sorted(r[0] for r in df.select(y.alias("c")).distinct().collect() if r[0] is not None)
    kept = classes[1:]
    if not kept:
        return df.sparkSession.createDataFrame([], "kind string, key string, class int, n bigint, k bigint, te double")
    # Rows are counted once per route; zones and the totals are sums of these few counts.
    routes = df.groupBy(pu, do).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(y == c).alias(f"k{c}") for c in kept])
    stats = routes.select("n", *[f"k{c}" for c in kept], F.inline(F.array(*[
        F.struct(F.lit(k).alias("kind"), key_column(k, pu, do).alias("key")) for k in KINDS]))).groupBy("kind", "key").agg(
        F.sum("n").alias("n"), *[F.sum(f"k{c}").alias(f"k{c}") for c in kept])
    total = F.sum("n").over(_by("kind"))
    allc = stats.withColumns({f"_prior{c}": F.sum(f"k{c}").over(_by("kind")) / total for c in kept}).select(
        "kind", "key", "n", F.inline(F.array(*[
            F.struct(F.lit(c).cast("int").alias("class"), F.col(f"k{c}").alias("k"), F.col(f"_prior{c}").alias("_prior"))
            for c in kept])))
    seen = allc.select("kind", "key", "class", "n", "k", smoothed(F.col("k"), F.col("n"), F.col("_prior"), m).alias("te"))
    unseen = allc.groupBy("kind", "class").agg(F.first("_prior").alias("te")).select(
        "kind", F.lit(None).cast("string").alias("key"), "class", F.lit(0).cast("bigint").alias("n"),
        F.lit(0).cast("bigint").alias("k"), "te")
    return seen.unionByName(unseen)


class ZoneRateEncoderModel(Model, _EncoderParams, MLWritable, MLReadable):
    """Applies a fitted :class:`ZoneRateEncoder` lookup with left joins.

    Rates are bounded by the zone domain and are broadcast: joined by key, all trips of a busy
    zone would meet in one task.

    The lookup stays a Parquet table (written when the encoder is fitted, copied into the
    model folder when the model is saved). Only the class codes and the per-kind priors
    for unseen keys, a handful of numbers, are held by the model object.
    """

    def __init__(self):
        super().__init__()
        self._lookup_path: str | None = None
        self._classes: list[int] = []
        self._priors: dict[tuple[str, int], float] = {}

    def set_lookup(self, spark: SparkSession, path: str) -> "ZoneRateEncoderModel":
        self._lookup_path = path
        priors = spark.read.parquet(path).filter(F.col("key").isNull()).select("kind", "class", "te").collect()
        self._priors = {(r["kind"], int(r["class"])): float(r["te"]) for r in priors}
        self._classes = sorted({c for _, c in self._priors})
        return self

    def _lookup(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self._lookup_path)

    def classes(self) -> list[int]:
        return list(self._classes)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        table = self._lookup(dataset.sparkSession)
        out = dataset
        pu, do = self.getOrDefault("puCol"), self.getOrDefault("doCol")
        classes = self.classes()
        for kind in KINDS:
            t = table.filter(F.col("kind") == kind)
            wide = t.filter(F.col("key").isNotNull()).groupBy("key").agg(
                *[F.max(F.when(F.col("class") == c, F.col("te"))).alias(f"{kind}_te_{c}") for c in classes])
            k = f"_{kind}_key"
            out = out.withColumn(k, key_column(kind, pu, do)).join(F.broadcast(wide.withColumnRenamed("key", k)), k, "left")
            for c in classes:
                col = f"{kind}_te_{c}"
                out = out.withColumn(col, F.coalesce(F.col(col), F.lit(self._priors.get((kind, c), 0.0))))
            out = out.drop(k)
        if self.getOrDefault("dropIds"):
            out = out.drop(pu, do)
        return out

    def output_columns(self) -> list[str]:
        return [f"{kind}_te_{c}" for kind in KINDS for c in self.classes()]

    def write(self):
        return _EncoderModelWriter(self)

    @classmethod
    def read(cls):
        return _EncoderModelReader(cls)


class _EncoderModelWriter(MLWriter):
    def __init__(self, instance: ZoneRateEncoderModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession.sparkContext)
        spark = SparkSession.getActiveSession() or self.sparkSession
        self.instance._lookup(spark).write.mode("overwrite").parquet(f"{path}/lookup")


class _EncoderModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> ZoneRateEncoderModel:
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext)
        model = self.cls()
        DefaultParamsReader.getAndSetParams(model, meta)
        return model.set_lookup(self.sparkSession, f"{path}/lookup")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TARGET_ENCODE_SQL = f"""
WITH k AS ({CARD_CASH_SQL}),
l AS (SELECT 'pu' AS kind, CAST(PULocationID AS VARCHAR) AS key, is_cash FROM k
      UNION ALL SELECT 'do', CAST(DOLocationID AS VARCHAR), is_cash FROM k
      UNION ALL SELECT 'route', CAST(PULocationID AS VARCHAR) || '_' || CAST(DOLocationID AS VARCHAR), is_cash FROM k),
p AS (SELECT kind, avg(is_cash) AS prior FROM l GROUP BY kind),
s AS (SELECT kind, key, count(*) AS n, sum(is_cash) AS cash FROM l GROUP BY ALL)
SELECT s.kind, s.key, CAST(n AS BIGINT) AS n, CAST(cash AS BIGINT) AS cash, (cash + 100 * prior) / (n + 100) AS te
FROM s JOIN p USING (kind)
UNION ALL SELECT kind, NULL, 0, 0, prior FROM p
"""

TARGET_ENCODE_MULTICLASS_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}),
y AS (SELECT *, CASE payment_label WHEN 'Flex Fare' THEN 0 WHEN '신용카드' THEN 1 ELSE 2 END AS y FROM c),
l AS (SELECT 'pu' AS kind, CAST(PULocationID AS VARCHAR) AS key, y FROM y
      UNION ALL SELECT 'do', CAST(DOLocationID AS VARCHAR), y FROM y
      UNION ALL SELECT 'route', CAST(PULocationID AS VARCHAR) || '_' || CAST(DOLocationID AS VARCHAR), y FROM y),
cls AS (SELECT * FROM (VALUES (1), (2)) t(cl)),
p AS (SELECT kind, cl, avg(CASE WHEN y = cl THEN 1.0 ELSE 0.0 END) AS prior FROM l, cls GROUP BY ALL),
s AS (SELECT kind, key, cl, count(*) AS n, count(*) FILTER (WHERE y = cl) AS k FROM l, cls GROUP BY ALL)
SELECT s.kind, s.key, CAST(s.cl AS INTEGER) AS class, CAST(n AS BIGINT) AS n, CAST(k AS BIGINT) AS k,
       (k + 100 * prior) / (n + 100) AS te
FROM s JOIN p ON s.kind = p.kind AND s.cl = p.cl
UNION ALL SELECT kind, NULL, CAST(cl AS INTEGER), 0, 0, prior FROM p
"""
