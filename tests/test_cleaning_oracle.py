"""The cleaning profiles agree with their DuckDB statement on the test tables."""

import os

import pytest

from policyflow.operators import cleaning
from policyflow.plans import catalog
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_basic_profile_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = catalog.clean_basic_profile(spark, d).collect()
    assert_same_rows(got, duck_rows(d, cleaning.CLEAN_BASIC_SQL), label="basic")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_advanced_profile_matches_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = catalog.clean_advanced_profile(spark, d).collect()
    assert_same_rows(got, duck_rows(d, cleaning.CLEAN_ADVANCED_SQL), label="advanced")
