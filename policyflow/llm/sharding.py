"""Shards that all hold the same mixture of sources.

Rows are shuffled within each source by a seeded hash. A row's rank over its
source's size is its fractional rank; in the order of fractional ranks every
stretch has the sources in their overall proportions, so cutting that order
into equal parts gives shards that match the mixture.

Ranks over a whole source, and over all rows, are put together from ranks
within blocks of rows and the sizes of the blocks before, so no task has to
sort a large source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from policyflow.session import materialize

#: Aimed number of rows in a block.
BLOCK_ROWS = 10_000


def _numbered(rows: DataFrame, groups: list[str], block: str, order: list[str], number: str) -> DataFrame:
    """Add the 0-based place of each row in its group, by block and then by ``order``."""
    sizes = rows.groupBy(*groups, block).count()
    before = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select(*(F.col(x).alias(f"_{x}") for x in (*groups, block)),
                         F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    same = F.lit(True)
    for name in (*groups, block):
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    within = F.row_number().over(Window.partitionBy(*groups, block).orderBy(*order)) - 1
    return (rows.withColumn("_within", within).join(first, same)
            .withColumn(number, F.col("_before") + F.col("_within"))
            .drop("_within", "_before", *(f"_{x}" for x in (*groups, block))))


def interleave_into_shards(rows: DataFrame, source: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard) to every row.

    Shards differ by at most one row, and each holds the same share of every
    ``source`` (NULL is one), to within at most as many rows as there are sources. The order is
    fixed by the seed and the rows' values; equal rows are interchangeable.
    Columns may have any names, also those added here, which are replaced.
    Places are found from two hashes of each row. Whole rows travel once, to
    meet their places; rows that are equal in all columns share a key, and one
    of them stands for all.
    """
    total = rows.count()
    blocks = max(1, -(-total // BLOCK_ROWS))
    values = [F.col(f"`{x}`") for x in rows.columns if x not in ("shard", "slot")]
    # A hash passes over NULLs, so where they stand is hashed too.
    mixed, tie = (F.xxhash64(F.lit(x), *(value.isNull() for value in values), *values) for x in (f"order {seed}", f"tie {seed}"))
    keyed = rows.select(F.col(f"`{source}`").alias("source"), mixed.alias("mixed"), tie.alias("tie"))
    shuffled = keyed.withColumn("block", F.pmod(F.shiftright("mixed", 20), F.lit(blocks)))
    ranked = _numbered(shuffled, ["source"], "block", ["mixed", "tie"], "rank")
    sizes = keyed.groupBy("source").agg(F.count("*").alias("size")).withColumnRenamed("source", "_source")
    ranked = ranked.join(sizes, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "block")
    # Fractional rank times the number of blocks: its whole part is the row's block in the overall order.
    place = (F.col("rank") + 0.5) / F.col("size") * blocks
    ordered = materialize(ranked.select("source", "mixed", "tie", place.alias("place"), F.floor(place).alias("block")), "ranks")
    numbered = _numbered(ordered, [], "block", ["place", "source", "mixed", "tie"], "position")
    shard = F.expr(f"position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    places = materialize(numbered.withColumn("shard", shard).select(
        "mixed", "tie", F.col("shard").cast("int").alias("shard"), (F.col("position") - first).alias("slot")), "places")
    counted = places.groupBy("mixed", "tie").agg(F.count("*").alias("copies"), F.first(F.struct("shard", "slot")).alias("place"))
    met = rows.select(F.struct(*values).alias("row"), mixed.alias("mixed"), tie.alias("tie")).join(counted, ["mixed", "tie"])
    repeated = met.where("copies > 1").groupBy("mixed", "tie").agg(F.first("row").alias("row")).join(places, ["mixed", "tie"])
    return (met.where("copies = 1").select("row.*", "place.*")
            .unionAll(repeated.select("row.*", "shard", "slot")))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet, a folder per shard; each file holds a run of slots, so a large shard takes many tasks."""
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every row of ``documents`` in eight shards with equal mixtures of sources.

    ``size`` is the sharded text's bytes and one more, ``text_crc32`` its
    checksum (NULL counts as empty). ``grown_shard`` is NULL: this order
    changes with the shard count.
    """
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "source", "text")
    text = F.coalesce("text", F.lit(""))
    return interleave_into_shards(documents, "source", shards=8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
