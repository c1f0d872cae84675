"""Helpers of operators that go through sorted rows one after another, across Arrow batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from policyflow.session import materialize

#: Rows of an Arrow batch that goes back to Spark.
BATCH_ROWS = 1000


def over_rows(work: Callable[[Iterator[dict]], Iterable[dict]], schema: StructType | str) -> tuple[Callable, StructType]:
    """Arguments of ``mapInArrow`` for a function from the rows of a task to new rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = iter(work(row for batch in batches for part in range(0, len(batch), BATCH_ROWS)
                         for row in batch.slice(part, BATCH_ROWS).to_pylist()))
        while rows := list(itertools.islice(made, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return apply, schema


def in_order(rows: DataFrame, ranges: list[Column], order: list[Column]) -> DataFrame:
    """A written copy of ``rows`` with ``at``: a number that grows with ``order`` over the whole table.

    Spark deals the rows into ranges of ``ranges``, whose order ``order`` must
    refine, so no task sorts a whole group. Numbers have gaps between tasks,
    and none between the rows of one task.
    """
    dealt = rows.repartitionByRange(*ranges).sortWithinPartitions(*order)
    return materialize(dealt.withColumn("at", F.monotonically_increasing_id()), "ordered")
