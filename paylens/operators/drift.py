"""How alike two parts of a table are, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.trips import CAT, NUM

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def train_test_drift(rows: DataFrame, numeric: list[str] = NUM, categorical: list[str] = CAT, part: str = "part") -> DataFrame:
    """Differences between the rows whose ``part`` is 'test' and those whose part is 'train'.

    Numeric features: means, and differences of mean and quartiles (test minus train).
    Categories have no order, so their mixes are compared by total variation distance: half the
    sum of the absolute differences of shares, 0 for equal mixes and 1 for disjoint ones. Values of
    an empty part are null.
    """
    train, test = F.col(part) == "train", F.col(part) == "test"
    wanted = {"mean": F.avg, **{name: (lambda c, q=q: F.percentile(c, F.lit(q))) for name, q in QUARTILES.items()}}
    sizes = [F.count_if(train).alias("n_train"), F.count_if(test).alias("n_test")]
    figures = rows.agg(*sizes, *[
        f(F.when(side, F.col(c).cast("double"))).alias(f"{name}_{k}_{where}")
        for k, c in enumerate(numeric) for name, f in wanted.items() for where, side in (("train", train), ("test", test))])
    numbers = figures.select("n_train", "n_test", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"mean_{k}_train").alias("train_mean"), F.col(f"mean_{k}_test").alias("test_mean"),
                 *[(F.col(f"{name}_{k}_test") - F.col(f"{name}_{k}_train")).alias(f"diff_{name}") for name in wanted],
                 F.lit(None).cast("double").alias("share_distance")) for k, c in enumerate(numeric)])))

    levels = rows.select(part, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in categorical])))
    counts = levels.groupBy("feature", "level").agg(*sizes)
    totals = counts.groupBy("feature").agg(F.sum("n_train").alias("all_train"), F.sum("n_test").alias("all_test"))
    distance = F.sum(F.abs(F.try_divide("n_test", "all_test") - F.try_divide("n_train", "all_train"))) / 2
    mixes = counts.join(totals, "feature").groupBy("feature").agg(
        F.max("all_train").alias("n_train"), F.max("all_test").alias("n_test"), distance.alias("share_distance"))
    columns = ["feature", "n_train", "n_test", "train_mean", "test_mean", *[f"diff_{name}" for name in wanted], "share_distance"]
    return numbers.unionByName(mixes, allowMissingColumns=True).select(*columns)
