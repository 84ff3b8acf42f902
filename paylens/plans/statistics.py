"""Statistical test and effect-size jobs over the clean trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import stats as ST
from paylens.plans.preparation import card_cash_table, clean_table, stored_card_cash_table


def cohens_d(spark: SparkSession, folder: str) -> DataFrame:
    return ST.cohens_d(card_cash_table(spark, folder))


def welch_ttest(spark: SparkSession, folder: str) -> DataFrame:
    return ST.welch_ttest(card_cash_table(spark, folder))


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    return ST.mann_whitney(stored_card_cash_table(spark, folder))


def anova_oneway(spark: SparkSession, folder: str) -> DataFrame:
    return ST.anova_oneway(clean_table(spark, folder))


def kruskal_wallis(spark: SparkSession, folder: str) -> DataFrame:
    from paylens.plans.preparation import stored_clean_table
    return ST.kruskal_wallis(stored_clean_table(spark, folder))


def eta_squared(spark: SparkSession, folder: str) -> DataFrame:
    return ST.eta_squared(clean_table(spark, folder))


def chi_square(spark: SparkSession, folder: str) -> DataFrame:
    return ST.chi_square(clean_table(spark, folder))


def cramers_v(spark: SparkSession, folder: str) -> DataFrame:
    return ST.cramers_v_table(clean_table(spark, folder))


def sample_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return ST.sample_size_sweep(stored_card_cash_table(spark, folder))


def slice_effects(spark: SparkSession, folder: str) -> DataFrame:
    return ST.slice_effects(clean_table(spark, folder))


def effect_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return ST.effect_ranking(card_cash_table(spark, folder))
