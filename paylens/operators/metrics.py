"""Classification metrics per training run from scored test rows, and run-log summaries.

Scored rows repeat when a run wrote a batch twice; a (run_id, trip_ref) pair is one
scored row. Confusion cells are computed per run with conditional counts over the class
codes, so all metrics are one aggregate per run followed by arithmetic on at most
k x k cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.trips import CLASS_NAMES, PROBABILITY_COLUMNS

CODES = sorted(CLASS_NAMES)


def scored_rows(predictions: DataFrame) -> DataFrame:
    """One row per (run_id, trip_ref)."""
    return predictions.dropDuplicates(["run_id", "trip_ref"])


def _name(code: Column) -> Column:
    pairs = []
    for k, v in CLASS_NAMES.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)


def confusion_cells(scored: DataFrame, actual: str = "actual", predicted: str = "predicted",
                    by: list[str] | None = None, codes: list[int] = CODES) -> DataFrame:
    """(by..., actual, predicted, n) for every pair of the labels present per group."""
    by = by if by is not None else ["run_id"]
    a, p = F.col(actual), F.col(predicted)
    agg = scored.groupBy(*by).agg(
        *[F.count_if((a == i) & (p == j)).alias(f"n_{i}_{j}") for i in codes for j in codes],
        *[F.max(((a == i) | (p == i)).cast("int")).alias(f"has_{i}") for i in codes],
    )
    cells = agg.select(*by, F.inline(F.array(*[
        F.struct(F.lit(i).alias(actual), F.lit(j).alias(predicted), F.col(f"n_{i}_{j}").cast("bigint").alias("n"),
                 ((F.col(f"has_{i}") == 1) & (F.col(f"has_{j}") == 1)).alias("_keep"))
        for i in codes for j in codes])))
    return cells.filter("_keep").drop("_keep")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    return confusion_cells(scored_rows(predictions))


def class_report_from_cells(cells: DataFrame, by: list[str] | None = None, actual: str = "actual",
                            predicted: str = "predicted") -> DataFrame:
    """Per group and label present: support, precision, recall and F1 (0 when undefined).

    One aggregate: every cell counts once towards its actual label (support, true
    positives) and once towards its predicted label.
    """
    by = by if by is not None else ["run_id"]
    a, p, n = F.col(actual), F.col(predicted), F.col("n")
    parts = cells.select(*by, F.inline(F.array(
        F.struct(a.alias("code"), n.alias("support"), F.lit(0).cast("bigint").alias("pred"),
                 F.when(a == p, n).otherwise(0).cast("bigint").alias("tp")),
        F.struct(p.alias("code"), F.lit(0).cast("bigint").alias("support"), n.alias("pred"),
                 F.lit(0).cast("bigint").alias("tp")),
    )))
    j = parts.groupBy(*by, "code").agg(F.sum("support").alias("support"), F.sum("pred").alias("pred"),
                                       F.sum("tp").alias("tp"))
    prec = F.when(F.col("pred") > 0, F.col("tp") / F.col("pred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    out = j.select(*by, "code", F.col("support").cast("bigint").alias("support"), F.col("tp").cast("bigint"),
                   prec.alias("precision"), rec.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") /
                (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)


def class_report(predictions: DataFrame) -> DataFrame:
    rep = class_report_from_cells(confusion_matrix(predictions))
    return rep.select("run_id", _name(F.col("code")).alias("label"), "support", "precision", "recall", "f1")


def overall_from(report: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Accuracy, macro and weighted scores per group, from a class report with ``tp``."""
    by = by if by is not None else ["run_id"]
    agg = report.groupBy(*by).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("_d"),
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"))
    return agg.select(*by, F.col("n").cast("bigint").alias("n"),
                      F.try_divide(F.col("_d").cast("double"), F.col("n")).alias("accuracy"),
                      "macro_precision", "macro_recall", "macro_f1", "weighted_f1")


def overall_metrics(predictions: DataFrame) -> DataFrame:
    return overall_from(class_report_from_cells(confusion_matrix(predictions)))


def f1_from_counts(correct: Column, predicted: Column, support: Column) -> list[Column]:
    """Precision, recall and F1 from counts, each 0 where it is undefined."""
    def share(part: Column, whole: Column, name: str) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0).alias(name)

    return [share(correct, predicted, "precision"), share(correct, support, "recall"),
            share(2 * correct, predicted + support, "f1")]


def label_scores(cells: DataFrame, by: list[str]) -> DataFrame:
    """Per group and each of the three classes, found or not: label, support, n_predicted,
    n_correct, precision, recall and F1. ``cells`` holds counts ``n`` by actual and predicted code."""
    a, p, n = F.col("actual"), F.col("predicted"), F.col("n")
    agg = cells.groupBy(*by).agg(*[f(c) for c in CODES for f in (
        lambda c: F.sum(F.when(a == c, n).otherwise(0)).alias(f"support_{c}"),
        lambda c: F.sum(F.when(p == c, n).otherwise(0)).alias(f"predicted_{c}"),
        lambda c: F.sum(F.when((a == c) & (p == c), n).otherwise(0)).alias(f"correct_{c}"))])
    rows = agg.select(*by, F.inline(F.array(*[
        F.struct(F.lit(CLASS_NAMES[c]).alias("label"), F.col(f"support_{c}").alias("support"),
                 F.col(f"predicted_{c}").alias("n_predicted"), F.col(f"correct_{c}").alias("n_correct")) for c in CODES])))
    return rows.select("*", *f1_from_counts(F.col("n_correct"), F.col("n_predicted"), F.col("support")))


def cash_threshold_curve(predictions: DataFrame, steps: int = 99) -> DataFrame:
    """How cash calls trade precision for recall, per run and threshold of 1 to ``steps`` percent.

    Every scored row enters one histogram cell, the highest threshold that its probability
    reaches as a decimal number; running sums from the top give all thresholds at once.
    """
    reached = F.floor(F.coalesce(F.col("p_cash"), F.lit(0.0)).cast("decimal(38,17)") * 100).cast("int")
    cells = scored_rows(predictions).groupBy("run_id", reached.alias("threshold_pct")).agg(
        F.count(F.lit(1)).alias("called"), F.count_if(F.col("actual") == 2).alias("cash"),
        F.count_if(F.col("actual") == 1).alias("card"))
    none = F.lit(0).cast("bigint")
    grid = cells.select("run_id").distinct().select(
        "run_id", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("threshold_pct"), none, none, none)
    filled = cells.union(grid).groupBy("run_id", "threshold_pct").agg(*[F.sum(c).alias(c) for c in ("called", "cash", "card")])
    above = Window.partitionBy("run_id").orderBy(F.col("threshold_pct").desc())
    curve = filled.select("run_id", "threshold_pct", F.sum("called").over(above).alias("n_called"),
                          F.sum("cash").over(above).alias("n_correct"), F.sum("card").over(above).alias("card_called_cash"),
                          F.sum("cash").over(Window.partitionBy("run_id")).alias("support"))
    curve = curve.filter(F.col("threshold_pct").between(1, steps)).select(
        "run_id", "threshold_pct", "n_called", "n_correct", "card_called_cash",
        *f1_from_counts(F.col("n_correct"), F.col("n_called"), F.col("support")))
    first = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("f1").desc(), "threshold_pct"))
    return curve.withColumn("best", first == 1)


def majority_baseline(predictions: DataFrame) -> DataFrame:
    """Accuracy and macro F1 of always predicting each run's largest actual class."""
    scored = scored_rows(predictions)
    counts = scored.groupBy("run_id", "actual").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("run_id")
    ranked = counts.withColumn("_r", F.row_number().over(w.orderBy(F.col("c").desc(), F.col("actual").asc()))) \
        .withColumn("_n", F.sum("c").over(w)).withColumn("_k", F.count(F.lit(1)).over(w))
    top = ranked.filter(F.col("_r") == 1)
    a = F.col("c") / F.col("_n")
    base = top.select("run_id", F.col("actual").cast("int").alias("majority"), a.alias("accuracy"),
                      ((2 * a / (1 + a)) / F.col("_k")).alias("macro_f1"))
    model = overall_metrics(predictions).select("run_id", F.col("macro_f1").alias("_model_f1"))
    return base.join(model, "run_id", "left").select(
        "run_id", "majority", "accuracy", "macro_f1", F.coalesce(F.col("_model_f1") > F.col("macro_f1"),
                                                                 F.lit(False)).alias("beats"))


def calibration_by_class(predictions: DataFrame, bins: int = 10) -> DataFrame:
    """Per run, class and probability decile: rows, mean probability, observed share."""
    scored = scored_rows(predictions)
    long = scored.select("run_id", "actual", F.inline(F.array(*[
        F.struct(F.lit(c).alias("actual_class"), F.col(col).alias("p")) for c, col in PROBABILITY_COLUMNS.items()])))
    b = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return long.groupBy("run_id", "actual_class", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"),
        F.avg((F.col("actual") == F.col("actual_class")).cast("double")).alias("observed"))


def run_leaderboard(run_log: DataFrame) -> DataFrame:
    """Best logged run per model family, with runs, mean CV score and rank."""
    runs = run_log.distinct()
    w = Window.partitionBy("best_model")
    best = runs.withColumn("_r", F.row_number().over(w.orderBy(F.col("test_macro_f1").desc(), F.col("run_at").desc(),
                                                                 F.col("model_path").asc())))
    best = best.withColumn("n_runs", F.count(F.lit(1)).over(w)).withColumn("mean_cv_macro_f1", F.avg("cv_macro_f1").over(w))
    top = best.filter(F.col("_r") == 1).select(
        "best_model", F.col("n_runs").cast("bigint"), F.col("test_macro_f1").alias("best_test_macro_f1"),
        "run_at", "data_file", "model_path", "mean_cv_macro_f1")
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("best_test_macro_f1").desc(), F.col("best_model").asc())).cast("int"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SCORED = "SELECT DISTINCT ON (run_id, trip_ref) * FROM test_predictions"

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({_SCORED}),
lab AS (SELECT run_id, actual AS code FROM s UNION SELECT run_id, predicted FROM s),
g AS (SELECT a.run_id, a.code AS actual, p.code AS predicted FROM lab a JOIN lab p ON a.run_id = p.run_id),
c AS (SELECT run_id, actual, predicted, count(*) AS n FROM s GROUP BY ALL)
SELECT g.run_id, CAST(g.actual AS INTEGER) AS actual, CAST(g.predicted AS INTEGER) AS predicted,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (run_id, actual, predicted)
"""

_REPORT_CTE = f"""
cm AS ({CONFUSION_MATRIX_SQL}),
r AS (SELECT run_id, code,
             sum(n) FILTER (WHERE actual = code) AS support,
             sum(n) FILTER (WHERE predicted = code) AS pred,
             sum(n) FILTER (WHERE actual = code AND predicted = code) AS tp
      FROM cm, (SELECT DISTINCT run_id AS rid, actual AS code FROM cm) lab WHERE cm.run_id = lab.rid GROUP BY ALL),
m AS (SELECT run_id, code, support,
             CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM r),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
      FROM m)"""

CLASS_REPORT_SQL = f"""WITH {_REPORT_CTE}
SELECT run_id, CASE code WHEN 0 THEN 'Flex Fare' WHEN 1 THEN '신용카드' WHEN 2 THEN '현금' END AS label,
       CAST(support AS BIGINT) AS support, precision, recall, f1 FROM f
"""

OVERALL_METRICS_SQL = f"""WITH {_REPORT_CTE},
a AS (SELECT run_id, sum(n) AS n, sum(n) FILTER (WHERE actual = predicted) AS d FROM cm GROUP BY run_id)
SELECT a.run_id, CAST(a.n AS BIGINT) AS n, coalesce(a.d, 0) / a.n AS accuracy, avg(precision) AS macro_precision,
       avg(recall) AS macro_recall, avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1
FROM a JOIN f USING (run_id) GROUP BY a.run_id, a.n, a.d
"""

MAJORITY_BASELINE_SQL = f"""
WITH s AS ({_SCORED}),
c AS (SELECT run_id, actual, count(*) AS c FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY c DESC, actual) AS rn,
             sum(c) OVER (PARTITION BY run_id) AS n, count(*) OVER (PARTITION BY run_id) AS k FROM c),
b AS (SELECT run_id, CAST(actual AS INTEGER) AS majority, c / n AS accuracy, (2 * (c / n) / (1 + c / n)) / k AS macro_f1
      FROM r WHERE rn = 1),
o AS ({OVERALL_METRICS_SQL})
SELECT b.run_id, b.majority, b.accuracy, b.macro_f1, coalesce(o.macro_f1 > b.macro_f1, false) AS beats
FROM b LEFT JOIN o USING (run_id)
"""

CALIBRATION_BY_CLASS_SQL = f"""
WITH s AS ({_SCORED}),
l AS (SELECT run_id, actual, 0 AS actual_class, p_flex AS p FROM s UNION ALL
      SELECT run_id, actual, 1, p_card FROM s UNION ALL SELECT run_id, actual, 2, p_cash FROM s)
SELECT run_id, CAST(actual_class AS INTEGER) AS actual_class, CAST(least(floor(p * 10), 9) AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS n, avg(p) AS mean_p,
       avg(CASE WHEN actual = actual_class THEN 1.0 ELSE 0.0 END) AS observed
FROM l GROUP BY ALL
"""

CASH_THRESHOLD_CURVE_SQL = f"""
WITH s AS ({_SCORED}),
c AS (SELECT run_id, CAST(t AS INTEGER) AS threshold_pct,
             count(*) FILTER (WHERE called) AS n_called, count(*) FILTER (WHERE called AND actual = 2) AS n_correct,
             count(*) FILTER (WHERE called AND actual = 1) AS card_called_cash, count(*) FILTER (WHERE actual = 2) AS cash
      FROM (SELECT *, CAST(p_cash AS DECIMAL(18, 6)) >= CAST(t AS DECIMAL(18, 6)) / 100 AS called FROM s, range(1, 100) g(t))
      GROUP BY ALL),
f AS (SELECT *, CASE WHEN n_called > 0 THEN n_correct / n_called ELSE 0.0 END AS precision,
             CASE WHEN cash > 0 THEN n_correct / cash ELSE 0.0 END AS recall,
             CASE WHEN n_called + cash > 0 THEN 2 * n_correct / (n_called + cash) ELSE 0.0 END AS f1 FROM c)
SELECT run_id, threshold_pct, n_called, n_correct, card_called_cash, precision, recall, f1,
       row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold_pct) = 1 AS best
FROM f
"""

RUN_LEADERBOARD_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log),
r AS (SELECT *, row_number() OVER (PARTITION BY best_model ORDER BY test_macro_f1 DESC, run_at DESC, model_path) AS rn,
             count(*) OVER (PARTITION BY best_model) AS n_runs, avg(cv_macro_f1) OVER (PARTITION BY best_model) AS mcv
      FROM d),
t AS (SELECT best_model, CAST(n_runs AS BIGINT) AS n_runs, test_macro_f1 AS best_test_macro_f1, run_at, data_file,
             model_path, mcv AS mean_cv_macro_f1 FROM r WHERE rn = 1)
SELECT *, CAST(row_number() OVER (ORDER BY best_test_macro_f1 DESC, best_model) AS INTEGER) AS rank FROM t
"""
