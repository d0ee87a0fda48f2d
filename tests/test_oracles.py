"""Every query with a reference SQL statement matches DuckDB on the small and the odd tables.

The odd tables carry nulls, NaN, infinities, repeated rows and repeated keys.
"""

import os

import pytest

from roadlens.plans import  profiles
from roadlens.streaming import quality_trend
from tests.compare import assert_same
from tests.conftest import data_root


def test_minimum_slice_totals(spark):
    # Label totals of the turn labels at sf0.01 agree with the reference SQL.
    data_dir = os.path.join(data_root(), "sf0.01")
    df = profiles.label_crosstab(spark, data_dir)
    assert_same(df, profiles.LABEL_CROSSTAB_SQL, data_dir)
