"""Ordering helpers: report sorts and skew-safe top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_report(df: DataFrame, *keys: Column) -> DataFrame:
    """Global sort; pass ``c.asc_nulls_first()`` or ``c.desc_nulls_last()`` keys."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, k: int, *keys: Column) -> DataFrame:
    """The first ``k`` rows by ``keys``; planned as TakeOrderedAndProject, a
    per-partition heap of k rows, never a full sort."""
    return df.orderBy(*keys).limit(k)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_keys: Sequence[Column],
                    k: int, rank_col: str, ties: bool = False) -> DataFrame:
    """Rows placed 1..k within each group.

    A filter on a ranking window lets Spark plan a group limit in two steps:
    each partition keeps only its first k rows per group before the shuffle,
    and the final window ranks those. A hot group therefore sends at most k
    rows per input partition across the network, never all of its rows.
    ``ties=True`` gives tied rows the same place (rank), otherwise places
    are distinct (row_number).
    """
    place = F.rank if ties else F.row_number
    w = Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy(*order_keys)
    return df.withColumn(rank_col, place().over(w)).filter(F.col(rank_col) <= k) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))
