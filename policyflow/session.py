"""Session helpers: table paths, a shared work folder and a builder for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

POLICY_INCOME = "policy_income"
POLICY_EXPORTS = "policy_exports"
POLICY_EXPORT_LINES = "policy_export_lines"
POLICY_MESSAGES = "policy_messages"


def build_session(app_name: str = "policyflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution on and a UTC session clock.

    On a cluster, leave ``master`` and ``shuffle_partitions`` unset and let the
    deployment decide; adaptive execution coalesces and splits shuffle
    partitions at run time.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write staged inputs, outputs and stream checkpoints below it, so a
    lost executor never takes the only copy of an intermediate result with
    it. When the setting is missing and Spark runs in local mode (tests, a
    laptop), a fresh folder is created and registered; on a cluster a
    missing setting is an error, since a machine-local folder is not shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext.getCheckpointDir()
    if configured and not registered:
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        configured = registered
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="policyflow-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new folder below the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint root and continue
    from the written copy.

    The result has no lineage: a lost executor or a later action reads the
    files instead of recomputing the plan, and no executor memory is held.
    """
    return write_stage(df, label)[0]


def write_stage(df: DataFrame, label: str = "stage") -> tuple[DataFrame, str]:
    """As :func:`materialize`, with the new table's folder, for :func:`remove_stage`."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_stage(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`write_stage` made in this run and nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
