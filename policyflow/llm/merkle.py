"""Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

The rows of each group are the leaves of a binary tree; the groups' roots are
the leaves of a last one. The trees are built by time-forward processing
(Chiang et al., "External-Memory Graph Algorithms", 1995): nodes are visited in
the order of their labels, and each sends its digest to its parent through a
priority queue ordered by label. Spark's sorted shuffle is the external part of
the queue: it carries digests from one block of nodes to the next. Within a
block they wait in a heap. A second sweep goes through the labels backwards and
brings every node the rest of its proof, from its own level to the root.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policyflow.llm.row_streams import in_order, over_rows
from policyflow.operators.joins import join_on_keys
from policyflow.session import materialize

#: Levels of a tree that one task builds at once; a block has two to this power of leaves.
BLOCK_LEVELS = 12


def row_digest(*fields: Column) -> Column:
    """Hex SHA-256 of a row: each field as its length in UTF-8 bytes, a colon and its text; NULL is a dash."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def _joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def sweep_forward(leaves: list[str], levels: int) -> list[list[str]]:
    """Digests of every level of a block, leaves first. A node without a neighbour is hashed alone."""
    nodes = [leaves, *([] for _ in range(levels))]
    # A message: label of the node that it goes to (level and place), the child's place, and its digest.
    queue = [(1, place // 2, place, digest) for place, digest in enumerate(leaves)] if levels else []
    while queue:
        level, place = queue[0][:2]
        received = []
        while queue and queue[0][:2] == (level, place):
            received.append(heapq.heappop(queue)[3])
        digest = _joined(received)
        nodes[level].append(digest)
        if level < levels:
            heapq.heappush(queue, (level + 1, place // 2, place, digest))
    return nodes


def sweep_back(nodes: list[list[str]], above: list[str]) -> list[list[str]]:
    """Proof of every leaf of a block; ``above`` is the proof of the block's root.

    A step of a proof is the sibling's digest after ``L`` or ``R``, the side
    on which it stands, or ``-`` for a node without one.
    """
    suffixes = [above]
    for level in reversed(nodes[:-1]):
        following = []
        for place in range(len(level)):
            other = place ^ 1
            step = "-" if other >= len(level) else ("L" if other < place else "R") + level[other]
            following.append([step, *suffixes[place // 2]])
        suffixes = following
    return suffixes


def _by_label(nodes: DataFrame) -> DataFrame:
    """Nodes dealt by block, in the order of their labels."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _block_of(row: dict) -> tuple:
    return row["tree"], row["block"]


def _roots_of_blocks(rows: Iterator[dict], levels: int) -> Iterator[dict]:
    for (tree, block), members in itertools.groupby(rows, _block_of):
        found = list(members)
        size = found[0]["size"]
        top = sweep_forward([row["digest"] for row in found], min(levels, (size - 1).bit_length()))[-1]
        yield {"tree": tree, "place": block, "digest": top[0], "size": -(-size >> levels)}


def _proofs_of_blocks(rows: Iterator[dict], levels: int) -> Iterator[dict]:
    for _, members in itertools.groupby(rows, _block_of):
        above = next(members)["proof"]  # the message to the block's root comes first
        found = list(members)
        nodes = sweep_forward([row["digest"] for row in found], min(levels, (found[0]["size"] - 1).bit_length()))
        for row, proof in zip(found, sweep_back(nodes, above), strict=True):
            yield row | {"proof": proof}


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 in the row's ``tree`` by ``order``, and ``size``, the tree's rows."""
    keys = [F.col(x) for x in ("tree", *order)]
    ordered = in_order(rows, keys, keys).withColumn("task", F.shiftright("at", 33))
    counts = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("count"))
    tasks = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "task", (F.coalesce(F.sum("count").over(tasks), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("count").over(Window.partitionBy("tree")).alias("size"))
    return join_on_keys(ordered, starts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _grow(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes of every level that ends a block, from the leaves to one root per tree."""
    stages = [leaves]
    while len(stages) == 1 or (stages[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = stages[-1].select("tree", "place", "digest", "size", F.shiftright("place", levels).alias("block"))
        stages.append(materialize(_by_label(nodes).mapInArrow(*over_rows(
            partial(_roots_of_blocks, levels=levels), "tree string, place long, digest string, size long")), "merkle-nodes"))
    return stages


def _prove(stages: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """The leaves with their proofs, from those of the roots (``tree``, ``place`` and ``proof``)."""
    for nodes in reversed(stages[:-1]):
        # Each block hears from above before its first node: both travel in one sorted shuffle.
        above = proofs.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "proof")
        below = nodes.withColumn("block", F.shiftright("place", levels))
        messages = _by_label(below.unionByName(above, allowMissingColumns=True))
        proofs = messages.mapInArrow(*over_rows(partial(_proofs_of_blocks, levels=levels), messages.schema))
    return proofs


def manifest(rows: DataFrame, group: str, order: str, leaf: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with ``proof``, ``subroot`` (of the row's group) and ``root`` (of all rows).

    ``leaf`` holds each row's digest. Leaves stand by ``order`` in their
    group, NULL first and ties by digest; groups stand by name, NULL first.
    An odd node at the end of a level is hashed alone, and a tree of one
    leaf is that leaf. All other columns travel along: leave out long ones.
    An empty table gives no rows.
    """
    packed = rows.select(F.struct(*(F.col(f"`{x}`") for x in rows.columns)).alias("row"),
                         F.col(f"`{group}`").cast("string").alias("tree"), F.col(f"`{order}`").alias("key"),
                         F.col(f"`{leaf}`").alias("digest"))
    trees = _grow(_placed(packed, ["key", "digest"]), block_levels)
    subroots = trees[-1].select("tree", F.col("digest").alias("subroot"))
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("subroot").alias("digest"))
    top = _grow(_placed(groups, ["key"]), block_levels)
    root = top[-1].select("digest").first()
    proofs = _prove(top, top[-1].select("tree", "place", F.array().cast("array<string>").alias("proof")), block_levels)
    proofs = materialize(proofs.select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "proof"), "merkle-groups")
    return join_on_keys(_prove(trees, proofs, block_levels), subroots, ["tree"]).select(
        "row.*", "proof", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof: another one than the manifest's if the row has changed."""
    def step(digest: Column, sibling: Column) -> Column:
        side, other = F.left(sibling, F.lit(1)), F.substring(sibling, 2, 64)
        return F.sha2(F.when(side == "L", F.concat(other, digest)).when(side == "R", F.concat(digest, other)).otherwise(digest), 256)

    return F.aggregate(proof, leaf, step)


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of a proof's sibling digests, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.substring(step, 2, 64)), ""), 256)
