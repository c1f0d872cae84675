"""Joins against sides whose size is only known at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policyflow.session import materialize


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, as grouping treats NULL as a
    group of its own; the key columns appear once, taken from ``left``."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    condition = None
    for c in keys:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        condition = term if condition is None else condition & term
    return left.join(renamed, condition, how).drop(*[f"__r_{c}" for c in keys])


def join_checked(big: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner",
                 small_is_written: bool = False, null_safe: bool = False) -> DataFrame:
    """Join ``big`` with a side whose size is only known once it is made.

    ``small`` is written to the checkpoint folder first, so Spark knows its
    bytes and broadcasts it only within its own limit. Pass
    ``small_is_written`` when ``small`` already reads a written table, and
    ``null_safe`` when a NULL key must match a NULL key.
    """
    if not small_is_written:
        small = materialize(small)
    if null_safe:
        return join_on_keys(big, small, [on] if isinstance(on, str) else list(on), how)
    return big.join(small, on, how)
