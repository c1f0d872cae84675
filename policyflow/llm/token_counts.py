"""Document lengths in flat token files that have no index.

A file is nothing but token ids of fixed width, with an end-of-document id
after each document. Files are cut into blocks of bytes; every block is scanned
by itself with a vectorised search for the end id, and a prefix scan over the
blocks of a file stitches the documents that cross their boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes read and scanned at once.
BLOCK_BYTES = 8 << 20


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for a location as Spark names it."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1).replace("file:/", "file:///", 1)
                                  if not path.startswith("file:///") else path)


def document_lengths(spark: SparkSession, token_dir: str, end_id: int, width: str = "<u2",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document of the files in ``token_dir``.

    Returns ``file``, ``document`` (its number in the file, from 0), ``start``
    (its first token in the file), ``n_tokens`` (without the end id) and
    ``ended``, which is false for tokens after a file's last end id. An end id
    right after another is an empty document; an empty file has none. ``width``
    is the numpy type of an id; bytes after the last whole id are ignored.
    """
    size = np.dtype(width).itemsize
    step = max(1, block_bytes // size)
    files = (spark.read.format("binaryFile").load(token_dir)
             .select(F.col("path").alias("file"), F.expr(f"length div {size}").alias("tokens")).where("tokens > 0"))
    blocks = files.select("file", "tokens", F.explode(F.sequence(F.lit(0), F.expr(f"(tokens - 1) div {step}"))).alias("block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * step
                system, path = _opened(row["file"])
                with system.open_input_file(path) as source:
                    data = source.read_at(min(step, row["tokens"] - first) * size, first * size)
                ends = np.flatnonzero(np.frombuffer(data, width) == end_id) + first
                yield pa.RecordBatch.from_pylist([row | {"ends": ends}], schema=pa.schema(
                    [("file", pa.string()), ("tokens", pa.int64()), ("block", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    dealt = blocks.repartition(F.col("file"), F.col("block"))  # blocks of a large file go to many tasks
    found = dealt.mapInArrow(scan, "file string, tokens long, block long, ends array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last_block = F.col("block") == F.expr(f"(tokens - 1) div {step}")
    stitched = (found.withColumns({
        "reached": F.coalesce(F.max(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1)).over(before), F.lit(-1)),
        "earlier": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))})
        # Tokens after the last end id are a document that has not ended.
        .withColumn("open", last_block & (F.coalesce(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1), "reached")
                                          < F.col("tokens") - 1))
        .withColumn("stops", F.when(F.col("open"), F.concat("ends", F.array("tokens"))).otherwise(F.col("ends"))))
    each = stitched.select("file", "tokens", "reached", "earlier", "stops", F.posexplode("stops").alias("at", "stop"))
    start = F.when(F.col("at") == 0, F.col("reached")).otherwise(F.get("stops", F.col("at") - 1)) + 1
    return each.select("file", (F.col("earlier") + F.col("at")).alias("document"), start.alias("start"),
                       (F.col("stop") - start).alias("n_tokens"), (F.col("stop") < F.col("tokens")).alias("ended"))
