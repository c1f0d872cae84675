"""Each report agrees with its DuckDB statement over the same tables."""

import os

import pytest

from policyflow.operators import reports
from policyflow.plans import catalog
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "policies_by_insurer": (catalog.policies_by_insurer, reports.POLICIES_BY_INSURER_SQL, True),
    "amount_by_payment_method": (catalog.amount_by_payment_method, reports.AMOUNT_BY_PAYMENT_METHOD_SQL, False),
    "policies_by_month": (catalog.policies_by_month, reports.POLICIES_BY_MONTH_SQL, True),
    "monthly_summary": (catalog.monthly_summary, reports.MONTHLY_SUMMARY_SQL, True),
    "top_clients": (catalog.top_clients, reports.TOP_CLIENTS_SQL, True),
    "payment_method_share": (catalog.payment_method_share, reports.PAYMENT_METHOD_SHARE_SQL, False),
    "insurer_monthly_summary": (catalog.insurer_monthly_summary, reports.INSURER_MONTHLY_SUMMARY_SQL, False),
    "advisor_monthly_activity": (catalog.advisor_monthly_activity, reports.ADVISOR_MONTHLY_ACTIVITY_SQL, False),
    "advisor_insurer_amounts": (catalog.advisor_insurer_amounts, reports.ADVISOR_INSURER_AMOUNTS_SQL, False),
    "payment_method_by_month": (catalog.payment_method_by_month, reports.PAYMENT_METHOD_BY_MONTH_SQL, False),
    "quarterly_summary_by_year": (catalog.quarterly_summary_by_year, reports.QUARTERLY_SUMMARY_BY_YEAR_SQL, True),
    "monthly_summary_rollup": (catalog.monthly_summary_rollup, reports.MONTHLY_SUMMARY_ROLLUP_SQL, False),
    "insurer_month_pivot": (catalog.insurer_month_pivot, reports.INSURER_MONTH_PIVOT_SQL, False),
    "running_monthly_total": (catalog.running_monthly_total, reports.RUNNING_MONTHLY_TOTAL_SQL, True),
    "month_over_month_change_by_insurer": (catalog.month_over_month_change_by_insurer,
                                           reports.MONTH_OVER_MONTH_CHANGE_BY_INSURER_SQL, False),
    "insurer_rank_by_month": (catalog.insurer_rank_by_month, reports.INSURER_RANK_BY_MONTH_SQL, False),
    "top_clients_per_insurer": (catalog.top_clients_per_insurer, reports.TOP_CLIENTS_PER_INSURER_SQL, False),
    "top_advisors_by_amount": (catalog.top_advisors_by_amount, reports.TOP_ADVISORS_BY_AMOUNT_SQL, True),
    "issue_lag_distribution": (catalog.issue_lag_distribution, reports.ISSUE_LAG_DISTRIBUTION_SQL, False),
    "negative_issue_lag_entries": (catalog.negative_issue_lag_entries, reports.NEGATIVE_ISSUE_LAG_ENTRIES_SQL, False),
    "issue_lag_by_insurer": (catalog.issue_lag_by_insurer, reports.ISSUE_LAG_BY_INSURER_SQL, False),
    "premium_expense_by_insurer": (catalog.premium_expense_by_insurer, reports.PREMIUM_EXPENSE_BY_INSURER_SQL, False),
    "client_policy_counts": (catalog.client_policy_counts, reports.CLIENT_POLICY_COUNTS_SQL, False),
    "client_cohort_retention": (catalog.client_cohort_retention, reports.CLIENT_COHORT_RETENTION_SQL, False),
    "policy_installments": (catalog.policy_installments, reports.POLICY_INSTALLMENTS_SQL, False),
    "policy_number_conflicts": (catalog.policy_number_conflicts, reports.POLICY_NUMBER_CONFLICTS_SQL, False),
    "insurer_amount_share": (catalog.insurer_amount_share, reports.INSURER_AMOUNT_SHARE_SQL, False),
    "product_line_summary": (catalog.product_line_summary, reports.PRODUCT_LINE_SUMMARY_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_root, folder, name):
    query, sql, ordered = CASES[name]
    d = os.path.join(data_root, folder)
    got = query(spark, d).collect()
    assert_same_rows(got, duck_rows(d, sql), ordered=ordered, label=name)
