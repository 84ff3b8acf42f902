"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from oracle import assert_matches
from paylens.operators import  encoding, stats
from paylens.plans import statistics as jst


def test_chi_square_statistics_match(spark, sf001):
    assert_matches(jst.chi_square(spark, sf001).drop("p"), sf001, stats.CHI_SQUARE_STATS_SQL, rel=1e-6)


def test_every_folder_exists(data_root):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.isdir(os.path.join(data_root, sf))
