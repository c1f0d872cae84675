"""Event decoding and event reports agree with their DuckDB statements."""

import os

import pytest

from policyflow.operators import reports
from policyflow.plans import catalog
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "event_stream_decode": (catalog.event_stream_decode, reports.EVENT_STREAM_DECODE_SQL, False),
    "payment_method_counts": (catalog.payment_method_counts, reports.PAYMENT_METHOD_COUNTS_SQL, True),
    "insurer_amounts": (catalog.insurer_amounts, reports.INSURER_AMOUNTS_SQL, False),
    "advisor_activity": (catalog.advisor_activity, reports.ADVISOR_ACTIVITY_SQL, True),
    "amount_statistics": (catalog.amount_statistics, reports.AMOUNT_STATISTICS_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_event_query_matches_sql(spark, data_root, folder, name):
    query, sql, ordered = CASES[name]
    d = os.path.join(data_root, folder)
    assert_same_rows(query(spark, d).collect(), duck_rows(d, sql), ordered=ordered, label=name)
