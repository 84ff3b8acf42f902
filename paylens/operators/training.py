"""The payment classifier: fitted chain, class weights, cross-validation and tuning.

The chain is one ``pyspark.ml`` ``Pipeline`` fitted on training rows only:

    ZoneRateEncoder -> MedianImputer -> (PopulationScaler) -> VectorAssembler
    -> classifier -> ClassScores

so a saved ``PipelineModel`` scores raw clean rows on its own, and cross-validation
refits every stage inside each fold (no encoder or median ever sees the scored fold).
Balanced class weights N / (k * n_c) are recomputed from the rows of every fit.

Classifiers: multinomial logistic regression, random forest, and gradient-boosted
trees. Spark's ``GBTClassifier`` is binary, so multiclass boosting is one-vs-rest: one
log-loss boosted model per class, whose class probabilities are normalised to sum to 1.
This differs from softmax boosting; predictions are the most probable class.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark import inheritable_thread_target, keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.encoding import ZoneRateEncoder
from paylens.operators.metrics import class_report_from_cells, confusion_cells
from paylens.session import scratch_path
from paylens.trips import CLASS_NAMES, NUM, PROBABILITY_COLUMNS, SEED

INPUTS = NUM + ["PULocationID", "DOLocationID", "hour", "day_of_week", "VendorID", "is_airport"]
PLAIN_INPUTS = [c for c in INPUTS if c not in ("PULocationID", "DOLocationID")]
N_CLASSES = len(CLASS_NAMES)
ROWS_PER_TASK = 500_000


# ---------------------------------------------------------------- preprocessing stages

class _ColumnsParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns", TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(inputCols=[])


class MedianImputer(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill nulls with exact medians learned on the training rows."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        cols = self.getOrDefault("inputCols")
        medians = [float("nan") if m is None else float(m) for m in exact_medians(dataset, cols)]
        return MedianImputerModel(inputCols=cols, medians=medians)


def exact_medians(rows: DataFrame, columns: list[str]) -> list[float | None]:
    """The median of each column, None without values.

    An exact median counts every distinct value in one place. Approximate percentiles on both sides
    of it come first, and values beyond them are moved to them: that keeps the median, and leaves
    few distinct values to count. Where both are the same value, it is the median.
    """
    values = [F.col(c).cast("double") for c in columns]
    around = rows.agg(*[F.percentile_approx(v, [0.48, 0.52], 100).alias(f"a{i}") for i, v in enumerate(values)]).first()
    medians = [a[0] if a and a[0] == a[1] else None for a in around]
    near = {f"m{i}": F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(a[0])), F.lit(a[1])))
            for i, (v, a) in enumerate(zip(values, around)) if a and a[0] != a[1]}
    exact = rows.agg(*[F.median(v).alias(name) for name, v in near.items()]).first().asDict() if near else {}
    return [exact.get(f"m{i}", m) for i, m in enumerate(medians)]


class MedianImputerModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "median per column (NaN when none)", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, medians=None):
        super().__init__()
        self._setDefault(medians=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = dict(zip(self.getOrDefault("inputCols"), self.getOrDefault("medians")))
        cols = []
        for c in dataset.columns:
            m = fills.get(c)
            if m is not None and not math.isnan(m):
                cols.append(F.coalesce(F.col(c).cast("double"), F.lit(m)).alias(c))
            else:
                cols.append(F.col(c))
        return dataset.select(*cols)


class PopulationScaler(Estimator, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and divide by the population SD (0 replaced by 1), learned on training rows."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getOrDefault("inputCols")
        row = dataset.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                          *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = [0.0 if row[f"m{i}"] is None else float(row[f"m{i}"]) for i in range(len(cols))]
        sds = []
        for i in range(len(cols)):
            s = row[f"s{i}"]
            sds.append(1.0 if s is None or s == 0 or math.isnan(s) else float(s))
        return PopulationScalerModel(inputCols=cols, means=means, sds=sds)


class PopulationScalerModel(Model, _ColumnsParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "column means", TypeConverters.toListFloat)
    sds = Param(Params._dummy(), "sds", "column population SDs", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, means=None, sds=None):
        super().__init__()
        self._setDefault(means=[], sds=[])
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = {c: (m, s) for c, m, s in zip(self.getOrDefault("inputCols"), self.getOrDefault("means"),
                                              self.getOrDefault("sds"))}
        return dataset.select(*[((F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c)
                                if c in stats else F.col(c) for c in dataset.columns])


class ClassScores(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Turn the classifier's probability vector into p_flex, p_card, p_cash and predicted."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arr = vector_to_array(F.col("probability")) if "probability" in dataset.columns else F.col("_proba")
        df = dataset.withColumn("_p", arr)
        total = F.aggregate(F.col("_p"), F.lit(0.0), lambda a, x: a + x)
        df = df.withColumn("_p", F.transform(F.col("_p"), lambda x: x / total))
        drop = {"rawPrediction", "probability", "prediction", "_proba", "features", "weight"}
        keep = [c for c in dataset.columns if c not in drop and not c.startswith("f_") and "_te_" not in c]
        out = df.select(*keep,
                        *[F.coalesce(F.get("_p", F.lit(k)), F.lit(0.0)).alias(name) for k, name in PROBABILITY_COLUMNS.items()],
                        (F.array_position(F.col("_p"), F.array_max(F.col("_p"))) - 1).cast("int").alias("predicted"))
        return out


# ---------------------------------------------------------------- one-vs-rest boosting

class _BoostParams(Params):
    labelCol = Param(Params._dummy(), "labelCol", "integer class column", TypeConverters.toString)
    weightCol = Param(Params._dummy(), "weightCol", "sample weight column", TypeConverters.toString)
    boostParams = Param(Params._dummy(), "boostParams", "GBTClassifier parameters as JSON", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="label", weightCol="weight", boostParams="{}")


class OneVsRestBoosting(Estimator, _BoostParams, MLWritable, MLReadable):
    """Multiclass gradient boosting as one binary log-loss GBT per class."""

    @keyword_only
    def __init__(self, *, labelCol="label", weightCol="weight", boostParams="{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "OneVsRestBoostingModel":
        label, weight = self.getOrDefault("labelCol"), self.getOrDefault("weightCol")
        params = json.loads(self.getOrDefault("boostParams"))
        data = dataset.select("features", F.col(label).cast("int").alias("_y"), F.col(weight).alias("_w")).cache()
        data.count()

        @inheritable_thread_target(dataset.sparkSession)
        def fit(c: int) -> GBTClassificationModel:
            binary = data.select("features", (F.col("_y") == c).cast("double").alias("_t"), "_w")
            return GBTClassifier(featuresCol="features", labelCol="_t", weightCol="_w", **params).fit(binary)

        try:  # a tree level is a short job that leaves cores idle, so the classes are fitted side by side
            with ThreadPoolExecutor(N_CLASSES) as pool:
                models = list(pool.map(fit, range(N_CLASSES)))
        finally:
            data.unpersist()
        m = OneVsRestBoostingModel(labelCol=label, weightCol=weight, boostParams=self.getOrDefault("boostParams"))
        m.models = models
        return m

    def write(self):
        return DefaultParamsWriter(self)

    @classmethod
    def read(cls):
        return DefaultParamsReader(cls)


class OneVsRestBoostingModel(Model, _BoostParams, MLWritable, MLReadable):
    def __init__(self, **kwargs):
        super().__init__()
        self._set(**kwargs)
        self.models: list[GBTClassificationModel] = []

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset
        names = []
        for c, m in enumerate(self.models):
            m = m.copy()
            m.setProbabilityCol(f"_prob{c}").setRawPredictionCol(f"_raw{c}").setPredictionCol(f"_pred{c}")
            df = m.transform(df)
            df = df.withColumn(f"_q{c}", vector_to_array(F.col(f"_prob{c}"))[1]).drop(f"_prob{c}", f"_raw{c}",
                                                                                    f"_pred{c}")
            names.append(f"_q{c}")
        return df.withColumn("_proba", F.array(*[F.col(n) for n in names])).drop(*names)

    def write(self):
        return _BoostWriter(self)

    @classmethod
    def read(cls):
        return _BoostReader(cls)


class _BoostWriter(MLWriter):
    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession.sparkContext,
                                         extraMetadata={"n_models": len(self.instance.models)})
        for c, m in enumerate(self.instance.models):
            m.write().overwrite().save(f"{path}/class_{c}")


class _BoostReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession.sparkContext)
        model = self.cls()
        DefaultParamsReader.getAndSetParams(model, meta)
        n = meta["extraMetadata"]["n_models"] if "extraMetadata" in meta else meta.get("n_models", N_CLASSES)
        model.models = [GBTClassificationModel.load(f"{path}/class_{c}") for c in range(int(n))]
        return model


# ---------------------------------------------------------------- weights and the chain

def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Per class: n_rows and weight = N / (k * n_c) for the classes present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    from pyspark.sql import Window
    w = Window.partitionBy(F.lit(1))
    return counts.select(label, F.col("n_rows").cast("bigint"),
                         (F.sum("n_rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_rows"))).alias("weight"))


def with_balanced_weights(df: DataFrame, label: str = "label", weight: str = "weight") -> DataFrame:
    """Attach the class weight of each row (a k-row table, broadcast)."""
    table = balanced_weights(df, label).select(label, F.col("weight").alias(weight))
    return df.join(F.broadcast(table), label)


DEFAULTS = {
    "logistic": {"C": 1.0},
    "random_forest": {"n_estimators": 200, "max_depth": 12, "min_samples_split": 2},
    "boosted_trees": {"n_estimators": 200, "learning_rate": 0.1, "max_depth": 6},
    "stochastic_boosting": {"n_estimators": 100, "learning_rate": 0.2, "max_depth": 6, "subsample": 0.8,
                            "colsample_bytree": 0.8, "min_child_weight": 1},
}


def make_classifier(family: str, params: dict, total_weight: float, seed: int = SEED):
    p = dict(DEFAULTS[family], **(params or {}))
    if family == "logistic":
        # At most 1000 L-BFGS steps, as in the study; each step is one pass over the rows, so
        # the stopping tolerance is Spark's default relative loss change rather than a tighter
        # one that only adds passes without changing predictions.
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", family="multinomial",
                                  regParam=1.0 / (float(p["C"]) * total_weight), elasticNetParam=0.0,
                                  standardization=False, maxIter=1000, tol=1e-6)
    if family == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                      numTrees=int(p["n_estimators"]), maxDepth=int(p["max_depth"]),
                                      minInstancesPerNode=max(1, int(p["min_samples_split"]) // 2),
                                      featureSubsetStrategy="sqrt", seed=seed, maxBins=64)
    boost = {"maxIter": int(p["n_estimators"]), "stepSize": float(p["learning_rate"]),
             "maxDepth": int(p["max_depth"]), "maxBins": 255, "seed": seed}
    if family == "stochastic_boosting":
        boost.update({"subsamplingRate": float(p["subsample"]),
                      "featureSubsetStrategy": str(round(float(p["colsample_bytree"]), 4)),
                      "minInstancesPerNode": max(1, int(round(float(p["min_child_weight"]))))})
    if family not in ("boosted_trees", "stochastic_boosting"):
        raise ValueError(f"unknown model family {family}")
    return OneVsRestBoosting(labelCol="label", weightCol="weight", boostParams=json.dumps(boost))


def evenly_dealt(rows: DataFrame, n_rows: int, most: int = ROWS_PER_TASK) -> DataFrame:
    """The same rows in equal partitions of at most ``most`` rows, as many for every core.

    Every pass of a fit waits for its largest partition, and a stored file of well compressed
    rows is read as one partition, however many rows it holds.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * max(1, math.ceil(n_rows / (cores * most))))


def read_evenly(spark: SparkSession, path: str, n_rows: int, most: int = ROWS_PER_TASK) -> DataFrame:
    """A table that :func:`evenly_dealt` rows were written to, in partitions of at most about ``most`` rows.

    Spark reads a table in about one partition per core, and a classifier keeps each partition in
    memory as a whole. The files are therefore read in groups that are small enough for that.
    """
    groups = math.ceil(n_rows / (spark.sparkContext.defaultParallelism * most))
    if groups <= 1:
        return spark.read.parquet(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    files = sorted(f.getPath().toString() for f in found if f.getPath().getName().endswith(".parquet"))
    return reduce(DataFrame.union, [spark.read.parquet(*files[k::groups]) for k in range(min(groups, len(files)))])


def fit_preparation(train: DataFrame, scale: bool = True) -> tuple[PipelineModel, DataFrame]:
    """The fitted stages from clean rows to a feature vector, and the prepared training rows.

    Preparation works on ``f_`` copies of the inputs, so scored rows keep their raw clean-table
    values. The zone encoder's lookup joins run once: every later fit reads the stored vectors.
    """
    n_rows = train.count()
    encoder = ZoneRateEncoder(labelCol="label", dropIds=False).fit(train)
    encoded = [f"{k}_te_{c}" for k in ("pu", "do", "route") for c in encoder.classes()]
    copies = SQLTransformer(statement="SELECT *, " + ", ".join(f"CAST({c} AS DOUBLE) AS f_{c}" for c in PLAIN_INPUTS + encoded)
                            + " FROM __THIS__")
    numeric = [f"f_{c}" for c in PLAIN_INPUTS + encoded]
    rows = copies.transform(encoder.transform(evenly_dealt(train, n_rows))).select(*train.columns, *numeric).persist()
    try:
        stages = [MedianImputer(inputCols=numeric).fit(rows)]
        if scale:
            stages.append(PopulationScaler(inputCols=numeric).fit(stages[0].transform(rows)))
        stages.append(VectorAssembler(inputCols=numeric, outputCol="features", handleInvalid="keep"))
        prepared = PipelineModel(stages).transform(rows).select(*train.columns, "features")
        path = scratch_path(train.sparkSession, "prepared_rows")
        prepared.write.parquet(path)
    finally:
        rows.unpersist()
    return PipelineModel([encoder, copies, *stages]), read_evenly(train.sparkSession, path, n_rows)


def fit_chain(train: DataFrame, family: str, params: dict | None = None, scale: bool = True,
              seed: int = SEED, balanced: bool = True) -> PipelineModel:
    """Fit the whole chain on ``train`` (which has an integer ``label``).

    ``balanced`` makes every class weigh the same; otherwise every row does.
    """
    return fit_prepared(*fit_preparation(train, scale), family, params, seed, balanced)


def fit_prepared(preparation: PipelineModel, rows: DataFrame, family: str, params: dict | None = None,
                 seed: int = SEED, balanced: bool = True) -> PipelineModel:
    """The whole chain from a fitted preparation and its rows, which several models can share.

    The stored rows are not persisted: each classifier keeps them in memory in its own form.
    """
    weighted = with_balanced_weights(rows) if balanced else rows.withColumn("weight", F.lit(1.0))
    return PipelineModel([*preparation.stages, *fit_classifier(weighted, family, params, seed)])


def fit_classifier(weighted: DataFrame, family: str, params: dict | None = None, seed: int = SEED) -> list:
    """The fitted classifier on prepared, weighted rows, and the stage that names its scores."""
    total = weighted.agg(F.sum("weight")).first()[0] or 1.0
    return [make_classifier(family, params or {}, float(total), seed).fit(weighted), ClassScores()]


def ablated_cells(train: DataFrame, test: DataFrame, removed: dict[str, list[str]], family: str, params: dict | None = None,
                  seed: int = SEED, parallel: int = 4, most_rows: int = 20_000_000) -> DataFrame:
    """Confusion counts (removed, actual, predicted, n) of one model per entry of ``removed``,
    each fitted without the inputs that the entry lists.

    Encodings, medians and scales of an input depend on no other input, so the rows are prepared
    once, and each model gets the vectors without the slots of its removed inputs. Up to ``parallel``
    models are fitted at a time. Each holds its rows in memory, so there are fewer at a time when
    together they would hold more than ``most_rows``.
    """
    preparation, rows = fit_preparation(train)
    names = preparation.stages[-1].getInputCols()
    weighted = with_balanced_weights(rows).select("label", "weight", F.col("features").alias("all"))
    path = scratch_path(train.sparkSession, "held_out_rows")
    preparation.transform(test).select("label", F.col("features").alias("all")).write.parquet(path)
    held_out = train.sparkSession.read.parquet(path)
    parallel = max(1, min(parallel, most_rows // max(1, rows.count())))

    @inheritable_thread_target(train.sparkSession)
    def cells(entry: tuple[str, list[str]]) -> list[tuple]:
        name, inputs = entry
        slots = [i for i, c in enumerate(names) if not any(c == f"f_{x}" or c.startswith(f"f_{x}_te_") for x in inputs)]
        kept = VectorSlicer(inputCol="all", outputCol="features", indices=slots)
        model = PipelineModel(fit_classifier(kept.transform(weighted), family, params, seed))
        counts = model.transform(kept.transform(held_out)).groupBy("label", "predicted").count().collect()
        return [(name, r["label"], r["predicted"], r["count"]) for r in counts]

    with ThreadPoolExecutor(parallel) as pool:
        found = [row for part in pool.map(cells, removed.items()) for row in part]
    return train.sparkSession.createDataFrame(found, "removed string, actual int, predicted int, n bigint")


def class_scores(scored: DataFrame, label: str = "label") -> DataFrame:
    """Per class on scored rows: label name, support, precision, recall, F1."""
    cells = confusion_cells(scored, actual=label, predicted="predicted", by=[])
    rep = class_report_from_cells(cells, by=[], actual=label, predicted="predicted")
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return rep.select(F.try_element_at(names, F.col("code")).alias("label"), "support", "precision", "recall", "f1")


def macro_f1(scored: DataFrame, label: str = "label") -> float:
    rows = class_scores(scored, label).collect()
    return float(np.mean([r["f1"] for r in rows])) if rows else 0.0


def prepared_folds(rows: DataFrame, folds: int = 3, fold_col: str = "fold", scale: bool = True) -> list[tuple[DataFrame, DataFrame]]:
    """Per fold, the weighted feature vectors of all other folds and those of the fold itself.

    Encoders, medians and scales never see the fold. Each is fitted once, whatever the number of
    models that are then compared on it.
    """
    out = []
    for f in range(folds):
        preparation, train = fit_preparation(rows.filter(F.col(fold_col) != f), scale)
        test = preparation.transform(rows.filter(F.col(fold_col) == f))
        out.append((with_balanced_weights(train).select("label", "features", "weight").persist(),
                    test.select("label", "features").persist()))
    return out


def fold_scores(folds: list[tuple[DataFrame, DataFrame]], family: str, params: dict | None = None, seed: int = SEED) -> list[float]:
    """Macro F1 of one family and parameter set on each prepared fold."""
    return [macro_f1(PipelineModel(fit_classifier(train, family, params, seed)).transform(test)) for train, test in folds]


def cross_validate(rows: DataFrame, family: str, params: dict | None = None, folds: int = 3,
                   fold_col: str = "fold", scale: bool = True, seed: int = SEED) -> DataFrame:
    """Macro F1 per fold (chain refitted on the other folds) and the mean as fold -1."""
    prepared = prepared_folds(rows, folds, fold_col, scale)
    scores = fold_scores(prepared, family, params, seed)
    out = [(f, test.count(), score) for f, ((_, test), score) in enumerate(zip(prepared, scores))]
    out.append((-1, sum(r[1] for r in out), float(np.mean(scores))))
    release(prepared)
    return rows.sparkSession.createDataFrame(out, "fold int, n_rows bigint, macro_f1 double")


def release(folds: list[tuple[DataFrame, DataFrame]]) -> None:
    for part in (part for fold in folds for part in fold):
        part.unpersist()


SEARCH_SPACE = {
    "stochastic_boosting": {"n_estimators": ("int", 100, 500), "learning_rate": ("log", 0.01, 0.3),
                            "max_depth": ("int", 3, 10), "subsample": ("float", 0.6, 1.0),
                            "colsample_bytree": ("float", 0.6, 1.0), "min_child_weight": ("int", 1, 10)},
    "boosted_trees": {"n_estimators": ("int", 100, 500), "learning_rate": ("log", 0.01, 0.3),
                      "max_depth": ("int", 3, 12)},
    "logistic": {"C": ("log", 0.01, 10.0)},
    "random_forest": {"n_estimators": ("int", 100, 500), "max_depth": ("int", 5, 20),
                      "min_samples_split": ("int", 2, 20)},
}


def sample_params(space: dict, rng: np.random.RandomState) -> dict:
    out = {}
    for k, (kind, lo, hi) in space.items():
        if kind == "int":
            out[k] = int(rng.randint(lo, hi + 1))
        elif kind == "log":
            out[k] = float(round(math.exp(rng.uniform(math.log(lo), math.log(hi))), 4))
        else:
            out[k] = float(round(rng.uniform(lo, hi), 4))
    return out


def tune(rows: DataFrame, families: list[str], trials: int = 20, seed: int = SEED, folds: int = 3,
         space: dict | None = None, parallel: int = 4) -> DataFrame:
    """Seeded random search scored by macro F1, its mean and spread over the folds; one row per trial.

    All trials share the prepared folds, and ``parallel`` of them are fitted at a time.
    """
    space = space or SEARCH_SPACE
    rng = np.random.RandomState(seed)
    plan = [(family, t, sample_params(space[family], rng)) for family in families for t in range(trials)]
    prepared = prepared_folds(rows, folds)

    @inheritable_thread_target(rows.sparkSession)
    def score(trial: tuple) -> tuple[float, float]:
        scores = fold_scores(prepared, trial[0], trial[2], seed)
        return float(np.mean(scores)), float(np.std(scores))

    with ThreadPoolExecutor(parallel) as pool:
        scores = list(pool.map(score, plan))
    release(prepared)
    best = max(range(len(plan)), key=lambda i: (scores[i][0], -i), default=None)
    found = [(family, t, json.dumps(params, sort_keys=True), *scores[i], i == best) for i, (family, t, params) in enumerate(plan)]
    return rows.sparkSession.createDataFrame(
        found, "family string, trial int, params string, cv_macro_f1 double, cv_std double, is_best boolean")
