"""The policy event topic: Kafka, or an offline folder of topic records.

Both transports carry the same records (key, value, topic, partition,
offset, timestamp, timestampType), so decoding and reports do not care which
one is used. Spark's Kafka connector must be on the classpath for the Kafka
transport; the folder transport needs nothing beyond Spark.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.schemas import TOPIC_RECORD_SCHEMA

DEFAULT_TOPIC = "ingresos_polizas"


@dataclass(frozen=True)
class TopicConfig:
    """Where the topic lives.

    ``transport`` is "kafka" (``servers`` and ``topic`` name it) or "folder"
    (``path`` holds Parquet files of topic records; each file is one log
    segment, and ``files_per_batch`` segments make one micro-batch).
    """

    transport: str = "folder"
    path: str | None = None
    servers: str | None = None
    topic: str = DEFAULT_TOPIC
    files_per_batch: int = 1
    options: dict = field(default_factory=dict)


def kafka_options(cfg: TopicConfig, writing: bool = False) -> dict[str, str]:
    """Options of Spark's Kafka source or sink: one set, security included, for writing, batch reading and streaming."""
    place = {"topic": cfg.topic} if writing else {"subscribe": cfg.topic, "startingOffsets": "earliest"}
    return {"kafka.bootstrap.servers": cfg.servers, **place, **cfg.options}


def read_stream(spark: SparkSession, cfg: TopicConfig) -> DataFrame:
    """Subscribe to the topic from its earliest records."""
    if cfg.transport == "kafka":
        return spark.readStream.format("kafka").options(**kafka_options(cfg)).load()
    if cfg.transport == "folder":
        return (spark.readStream.schema(TOPIC_RECORD_SCHEMA).format("parquet")
                .options(maxFilesPerTrigger=cfg.files_per_batch, path=cfg.path, **cfg.options).load())
    raise ValueError(f"unknown transport {cfg.transport!r}")


def read_batch(spark: SparkSession, cfg: TopicConfig) -> DataFrame:
    """Read everything the topic holds now, as a bounded DataFrame."""
    if cfg.transport == "kafka":
        return spark.read.format("kafka").options(**kafka_options(cfg)).load()
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(cfg.path)


#: Records that one task writes to a segment.
FILE_ROWS = 500_000


def write_segments(records: DataFrame, path: str, segments: int) -> TopicConfig:
    """Lay topic records out as a folder of time-ordered segments, one per micro-batch.

    Segments are written one after another, as the stream reads files in the
    order of their modification times. Each covers one stretch of arrival
    times and consists of equally many files, as many as its records need.
    """
    ordered = records.select(*[F.col(f.name) for f in TOPIC_RECORD_SCHEMA.fields])
    at = F.unix_micros("timestamp")
    marks = [i / segments for i in range(1, segments)]
    row = ordered.agg(F.count("*").alias("rows"), F.percentile_approx(at, F.array(*map(F.lit, marks)), 10_000).alias("cuts")
                      if marks else F.array().alias("cuts")).first()
    files = max(1, -(-row["rows"] // (segments * FILE_ROWS)))
    cuts = [None, *sorted(set(row["cuts"] or [])), None]
    for low, high in zip(cuts, cuts[1:], strict=False):
        part = ordered
        if low is not None:
            part = part.where(at > low)
        if high is not None:
            part = part.where((at <= high) | at.isNull() if low is None else at <= high)
        part.repartition(files).sortWithinPartitions("timestamp", "partition", "offset").write.mode("append").parquet(path)
    return TopicConfig(transport="folder", path=path, files_per_batch=files)


def publish(messages: DataFrame, cfg: TopicConfig) -> None:
    """Publish one message per row of ``messages`` (columns key, value).

    Kafka assigns partitions and offsets. The folder transport appends full
    topic records: a task's messages form a partition, and offsets go on from
    the publish time, so they grow from one call to the next.
    """
    out = messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
    if cfg.transport == "kafka":
        out.write.format("kafka").options(**kafka_options(cfg, writing=True)).save()
    elif cfg.transport == "folder":
        began = time.time_ns() // 1000
        place = F.monotonically_increasing_id()
        out.select("key", "value", F.lit(cfg.topic).alias("topic"), F.shiftright(place, 33).cast("int").alias("partition"),
                   (F.lit(began) + place.bitwiseAND((1 << 33) - 1)).alias("offset"),
                   F.timestamp_micros(F.lit(began)).alias("timestamp"), F.lit(0).alias("timestampType")) \
           .write.mode("append").parquet(cfg.path)
    else:
        raise ValueError(f"unknown transport {cfg.transport!r}")
