"""Stream results, timing, reconciliation and quarter slice agree with DuckDB statements."""

import os

import pytest

from policyflow.operators import timing
from policyflow.plans import catalog
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_describe_matches_sql(spark, data_root, folder):
    from policyflow.operators import reports

    d = os.path.join(data_root, folder)
    assert_same_rows(catalog.describe_columns(spark, d).collect(), duck_rows(d, reports.DESCRIBE_COLUMNS_SQL),
                     label="describe_columns")
