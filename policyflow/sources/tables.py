"""Readers of the policy tables kept as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from policyflow.schemas import SOURCE_COLUMNS
from policyflow.session import (
    POLICY_EXPORT_LINES,
    POLICY_EXPORTS,
    POLICY_INCOME,
    POLICY_MESSAGES,
    read_table,
)


def policy_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income entries as exported, every field text."""
    return read_table(spark, tables_dir, POLICY_INCOME).select(*SOURCE_COLUMNS)


def policy_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of export files: export_id, file_name, exported_at, encoding."""
    return read_table(spark, tables_dir, POLICY_EXPORTS)


def policy_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each export file, one row per physical line."""
    return read_table(spark, tables_dir, POLICY_EXPORT_LINES).select("export_id", "line_no", "line")


def policy_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the policy event topic, as Spark's Kafka source returns them."""
    return read_table(spark, tables_dir, POLICY_MESSAGES)


def policy_archive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older records of the event topic."""
    return read_table(spark, tables_dir, "policy_archive_messages")
