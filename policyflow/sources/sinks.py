"""Writers used by the jobs, and SQL exposure of a table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet folder."""
    df.write.mode("overwrite").parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Overwrite a Parquet folder partitioned by ``columns``; NULL values go to
    a partition of their own. Readers filtering on a partition column read
    only the matching folders."""
    df.write.mode("overwrite").partitionBy(*columns).parquet(path)


#: CSV options that keep quotes and the white space at a field's edges.
EXACT_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_single_file(df: DataFrame, path: str) -> None:
    """Overwrite a folder with one UTF-8 CSV file with header and ISO dates.

    One file means one writing task: meant for small exports, not for a
    table at full scale (use ``write_csv_report`` there).
    """
    df.coalesce(1).write.mode("overwrite").option("header", True).options(**EXACT_TEXT).csv(path)


def write_csv_report(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite a CSV folder, one file per task."""
    df.write.mode("overwrite").option("header", header).options(**EXACT_TEXT).csv(path)


def register_view(df: DataFrame, name: str, cache: bool = False) -> DataFrame:
    """Expose ``df`` to SQL under ``name``; optionally cache it eagerly."""
    df.createOrReplaceTempView(name)
    spark: SparkSession = df.sparkSession
    if cache:
        spark.sql(f"CACHE TABLE `{name}`")
    return spark.table(name)


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet folder a job wrote, or an empty table of ``schema`` when
    the job never wrote it (a stream that received no batch)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
