"""Sharded documents against the given ones, and shard files, on made-up rows."""

from __future__ import annotations

import collections
import os
import zlib

from policyflow.llm import sharding


def test_every_document_is_in_one_shard_with_its_text(spark, tmp_path):
    rows = [(i, f"text {i % 50} é" * (i % 7), "big" if i % 3 else f"s{i % 5}") for i in range(400)] + [(7, None, None), (7, None, None), (None, "", "big")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.document_shards(spark, str(tmp_path)).collect()
    expected = [(i, len((text or "").encode()) + 1, zlib.crc32((text or "").encode()), source) for i, text, source in rows]
    assert collections.Counter((r["doc_id"], r["size"], r["text_crc32"], r["source"]) for r in found) == collections.Counter(expected)
    sizes = collections.Counter(r["shard"] for r in found)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    mixture = collections.Counter(r["shard"] for r in found if r["source"] == "big")
    assert max(mixture.values()) - min(mixture.values()) <= len({r[2] for r in rows})


def test_shard_files_hold_runs_of_slots(spark, tmp_path):
    rows = spark.range(5000).selectExpr("id", "id % 3 AS source", "repeat('x', 200) AS text")
    sharded = sharding.interleave_into_shards(rows, "source", shards=2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sharding.write_shards(sharded, str(tmp_path / "shards"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.exceptAll(sharded.select(*back.columns)).count() == 0 and back.count() == 5000
    for shard in ("shard=0", "shard=1"):
        files = [x for x in os.listdir(tmp_path / "shards" / shard) if x.endswith(".parquet")]
        assert len(files) > 1
        runs = [[r[0] for r in spark.read.parquet(str(tmp_path / "shards" / shard / x)).select("slot").collect()] for x in files]
        assert all(run == list(range(run[0], run[0] + len(run))) for run in runs)
