"""As-of join: for each message, the version of its entry that was valid when it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds in a block of an entry's timeline.
BLOCK_SECONDS = 86_400


def valid_versions(messages: DataFrame, versions: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``messages`` with ``valid``, the version of the same entry that was the latest at the time, or NULL.

    ``messages`` has ``id`` and ``at``; ``versions`` has ``id``, ``at``,
    ``place`` (which orders versions of the same time) and ``version``. A
    version counts from its own time on.

    An entry may have a large part of all messages. So timelines are cut into
    blocks of time: the last version is carried forward within a block by one
    window, and from block to block by another over one row per block.
    """
    block = F.floor(F.unix_seconds("at") / F.lit(block_seconds)).alias("block")
    known = messages.where(F.col("id").isNotNull() & F.col("at").isNotNull())
    sent = known.select("id", "at", block, F.struct(*messages.columns).alias("message"))
    held = versions.where(F.col("id").isNotNull() & F.col("at").isNotNull()).select("id", "at", block, "place", "version")
    together = sent.unionByName(held, allowMissingColumns=True)
    last = F.max_by("version", F.when(F.col("message").isNull(), F.struct("at", "place")))
    earlier = Window.partitionBy("id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = together.groupBy("id", "block").agg(last.alias("last")).select(
        "id", "block", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    upto = Window.partitionBy("id", "block").orderBy("at", F.col("message").isNotNull(), "place").rowsBetween(Window.unboundedPreceding, 0)
    found = together.withColumn("valid", F.last("version", ignorenulls=True).over(upto)).where("message IS NOT NULL").join(carried, ["id", "block"])
    rest = messages.where(F.col("id").isNull() | F.col("at").isNull())
    return found.select("message.*", F.coalesce("valid", "carried").alias("valid")).unionByName(rest, allowMissingColumns=True)
