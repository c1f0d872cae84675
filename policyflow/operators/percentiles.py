"""Exact percentiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policyflow.session import materialize


def exact_percentile(rows: DataFrame, group: str, value: str, percent: int, name: str) -> DataFrame:
    """Per ``group``, the least ``value`` that at least ``percent`` percent of its values do not exceed.

    NULL groups and values are left out. Equal values are counted together
    and dealt to tasks by range, so a group that holds a large part of all
    rows is spread over many tasks. The tasks' counts tell which one holds the
    percentile, and only its values are looked through.
    """
    counts = rows.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group, value).count()
    dealt = materialize(counts.repartitionByRange(group, value).withColumn("_task", F.spark_partition_id()), "values")
    tasks = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    held = dealt.groupBy(group, "_task").agg(F.sum("count").alias("_held")).select(
        group, "_task", "_held", F.coalesce(F.sum("_held").over(tasks), F.lit(0)).alias("_before"),
        F.expr(f"(sum(_held) OVER (PARTITION BY `{group}`) * {percent} + 99) div 100").alias("_wanted"))
    holding = held.where((F.col("_before") < F.col("_wanted")) & (F.col("_wanted") <= F.col("_before") + F.col("_held")))
    upto = F.sum("count").over(Window.partitionBy(group, "_task").orderBy(value))
    found = dealt.join(holding, [group, "_task"]).withColumn("_upto", F.col("_before") + upto)
    return found.where(F.col("_upto") >= F.col("_wanted")).groupBy(group).agg(F.min(value).alias(name))
