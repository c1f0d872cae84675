"""Column expressions: text repair, number and date reading, rounding, JSON.

Each function maps Columns to a Column built from Spark's own functions, so
it runs inside whole-stage code generation with no Python in the hot path.
"""

from policyflow.functions.dates import (
    calendar_quarter,
    issue_lag_days,
    parse_date_flexible,
    parse_date_padded,
    parse_event_time,
    year_month_key,
)
from policyflow.functions.numbers import (
    parse_amount,
    parse_amount_csv,
    parse_id,
    parse_id_csv,
    parse_number_or_zero,
    round_amount,
    zero_to_null,
)
from policyflow.functions.text import (
    normalize_payment_method,
    repair_mojibake,
    strip_foreign_chars,
    trim_space,
)

__all__ = [
    "calendar_quarter",
    "issue_lag_days",
    "normalize_payment_method",
    "parse_amount",
    "parse_amount_csv",
    "parse_date_flexible",
    "parse_date_padded",
    "parse_event_time",
    "parse_id",
    "parse_id_csv",
    "parse_number_or_zero",
    "repair_mojibake",
    "round_amount",
    "strip_foreign_chars",
    "trim_space",
    "year_month_key",
    "zero_to_null",
]
