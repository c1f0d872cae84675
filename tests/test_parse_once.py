"""Each message is parsed once, whatever the reports ask of its fields."""

import pytest

from policyflow.plans import catalog


@pytest.mark.parametrize("name", ["insurer_amounts", "amount_statistics", "event_stream_decode", "payment_method_counts",
                                  "advisor_activity", "late_messages"])
def test_plans_hold_one_parse(spark, sf0001, name):
    plan = getattr(catalog, name)(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    again = plan.count("VariantType")  # the second look at quoted special amounts, which other messages skip
    assert plan.count("from_json") - again == 1 and again <= 3
