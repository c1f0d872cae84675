"""Training corpus from the documents table, stage by stage.

Each stage takes (spark, documents, tables_dir) and returns a table, which is
written and read again before the next stage. All but the last return the
columns of ``documents``:

1. documents that the quality classifier rejects go;
2. one document of each class of copies and near duplicates stays;
3. documents that quote a benchmark item go;
4. personal data is replaced by its kind, and ``n_chars`` follows the text;
5. what is left is packed into training sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm import decontaminate, jaccard_join, packing, private_data, site_quality
from policyflow.llm.token_ids import read_ranks
from policyflow.session import materialize, read_table


def keep_good(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return site_quality.keep_good(documents, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return jaccard_join.keep_one_per_class(documents)


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate.remove_contaminated(documents, read_table(spark, tables_dir, "benchmark"))


def mask_private_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    masked = documents.withColumn("text", private_data.mask_private_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else masked


def pack(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(documents, read_ranks())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a table in the checkpoint folder."""
    found = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        found = materialize(stage(spark, found, tables_dir), name.replace(" ", "-"))
    return found
