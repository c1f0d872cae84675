"""Similarity join of texts on five-word shingles, by chosen paths.

Texts are similar when the Jaccard similarity of their sets of five-word
shingles is 0.8 or more. The join follows Christiani, Pagh and Sivertsen
("Scalable and Robust Set Similarity Join", 2018): each set is reduced to a
MinHash sketch, and a recursion splits the texts by the values of sketch
positions drawn at random. Similar texts tend to take the same path. A bucket
that is small enough is compared by brute force; several independent runs
bring the recall to its target.

What the buckets give is only which texts may belong together. The shingle sets
of those groups are then compared exactly, each pair of texts once, so the
number of links and the classes hold no estimate. Pairs are never written out:
a block of texts gives one row per text.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.word_hashes import TextBuffer, mixed
from policyflow.operators.graph import connected_components
from policyflow.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Least probability that two texts just at the similarity meet in a bucket.
RECALL = 0.9999
#: Positions of a sketch.
SKETCH = 64
#: Texts that share a bucket for brute force.
BUCKET = 1000
#: Levels of recursion; buckets that are still large then are compared block by block.
DEPTH = 4
#: Sketches of texts at the similarity agree on fewer positions than this once in 10,000 pairs.
SKETCH_AGREEMENT = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / SKETCH)
#: Texts, and shingles, of a block whose sets are compared at once; a task holds two blocks.
BLOCK_TEXTS = 500
BLOCK_SHINGLES = 500_000
#: Bytes that are hashed at once; longer texts are hashed in pieces.
PIECE_BYTES = 400_000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_DRAW = np.random.default_rng(5)
_FACTORS = _DRAW.integers(0, 1 << 32, SKETCH, np.uint32) | np.uint32(1)
_FLIPS = _DRAW.integers(0, 1 << 32, SKETCH, np.uint32)


def text_key(text: Column) -> Column:
    """Key of a text: equal for exact copies only. NULL counts as empty."""
    return F.md5(F.coalesce(text, F.lit("")))


def _pieces(data: bytes) -> Iterator[bytes]:
    """A long text in pieces that overlap by one word less than a shingle has, so that no shingle is lost or new."""
    start, size = 0, PIECE_BYTES
    while len(data) - start > size:
        space = _SPACE.search(data, start + size)
        if space is None:
            break
        piece = data[start:space.start()]
        parts = piece.rsplit(None, SHINGLE_WORDS - 1)
        if len(parts) < SHINGLE_WORDS:  # very long words
            size *= 2
            continue
        yield piece
        start, size = start + len(parts[0]), PIECE_BYTES
    yield data[start:]


def _blocks(texts: pd.Series) -> Iterator[tuple[list[int], list[bytes]]]:
    """Texts in lower case, in blocks of limited size: the number of the text of each piece, and the pieces."""
    numbers, block, size = [], [], 0
    for number, text in enumerate(texts):
        for piece in _pieces((text or "").lower().encode()):
            if block and size + len(piece) > PIECE_BYTES:
                yield numbers, block
                numbers, block, size = [], [], 0
            numbers.append(number)
            block.append(piece)
            size += len(piece)
    if block:
        yield numbers, block


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every five-word window and the number of its text; words are compared in lower case."""
    buffer = TextBuffer(texts)
    first, last = buffer.words()
    words, text = buffer.hashes(first, last), buffer.text_of(first)
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    window = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        window = window * np.uint64(0xD6E8FEB86659FD93) + words[i:n + i]
    whole = text[SHINGLE_WORDS - 1:] == text[:n] if n else np.zeros(0, bool)
    return mixed(window[whole]), text[:n][whole]


def sketches(texts: pd.Series) -> pd.Series:
    """MinHash sketch of each text as signed 32-bit numbers; None under five words."""
    found: list[np.ndarray | None] = [None] * len(texts)
    for numbers, block in _blocks(texts):
        window, text = shingles(block)
        short = (window >> np.uint64(32)).astype(np.uint32)
        start = np.flatnonzero(np.diff(text, prepend=-1))
        rows = np.empty((len(start), SKETCH), np.uint32)
        for i in range(SKETCH if len(start) else 0):
            rows[:, i] = np.minimum.reduceat((short ^ _FLIPS[i]) * _FACTORS[i], start)
        for at, row in zip(text[start], rows, strict=True):
            earlier = found[numbers[at]]
            found[numbers[at]] = row.copy() if earlier is None else np.minimum(earlier, row)
    return pd.Series([None if x is None else x.view(np.int32) for x in found], dtype=object)


def shingle_sets(texts: pd.Series) -> pd.Series:
    """Distinct shingle hashes of each text, 8 bytes each."""
    found: list[bytes] = [b""] * len(texts)
    for numbers, block in _blocks(texts):
        window, text = shingles(block)
        bounds = np.searchsorted(text, np.arange(len(block) + 1))
        for number, a, b in zip(numbers, bounds, bounds[1:], strict=False):
            earlier = np.frombuffer(found[number], np.uint64)
            found[number] = np.unique(np.concatenate([earlier, window[a:b]])).tobytes()
    return pd.Series(found, dtype=object)


def first_positions(recall: float = RECALL, seed: int = 3) -> list[tuple[int, int]]:
    """Runs and the sketch positions they start with, as many runs as the recall needs.

    Each run draws every position with probability 1 / (similarity * sketch
    size). A pair at the similarity stays together in one level of a run with
    probability 1 - 1/e or more, and in all levels with that of a branching
    process of ``DEPTH`` generations.
    """
    stays = 1.0
    for _ in range(DEPTH):
        stays = 1 - math.exp(-stays)
    chance = random.Random(seed)
    runs = math.ceil(math.log(1 - recall) / math.log(1 - stays))
    return [(run, i) for run in range(runs) for i in range(SKETCH) if chance.random() < 1 / (SIMILARITY * SKETCH)]


def _in_groups(columns: list[str], work: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable:
    """Apply ``work`` to each run of rows with equal ``columns``, across Arrow batches."""

    def apply(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            keys = frame[columns]
            starts = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
            if waiting and (keys.iloc[0].to_numpy() != waiting[-1][columns].iloc[-1].to_numpy()).any():
                yield work(pd.concat(waiting))
                waiting = []
            out = []
            for a, b in zip(starts, [*starts[1:], None], strict=True):
                if b is None:
                    waiting.append(frame.iloc[a:])
                elif waiting:
                    out.append(work(pd.concat([*waiting, frame.iloc[a:b]])))
                    waiting = []
                else:
                    out.append(work(frame.iloc[a:b]))
            if out:
                yield pd.concat(out)
        if waiting:
            yield work(pd.concat(waiting))

    return apply


def _roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the least index in the component of each row."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root)))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _numbers(count: Column) -> Column:
    """The numbers from 0 to ``count`` - 1; none for NULL or 0."""
    return F.when(count > 0, F.sequence(F.lit(0).cast("long"), count - 1)).otherwise(F.array().cast("array<long>"))


def _block_pairs(rows: DataFrame, own: Column, meets: Column) -> DataFrame:
    """Copy each row to every pair of blocks that it takes part in.

    ``own`` is the row's block and ``meets`` the blocks that it is compared
    with, its own among them. Adds ``own``, and the pair as ``low`` and ``high``.
    """
    other = rows.withColumns({"own": own, "_other": F.explode(meets)})
    return other.withColumns({"low": F.least("own", "_other"), "high": F.greatest("own", "_other")}).drop("_other")


def _grouped(rows: DataFrame, columns: list[str], work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    return rows.repartition(*columns).sortWithinPartitions(*columns).mapInPandas(_in_groups(columns, work), schema)


def candidate_links(texts: DataFrame) -> DataFrame:
    """Links that join all texts which may be similar: ``key`` and ``other``.

    ``texts`` has one row per distinct text: ``key`` and ``sketch``. Texts in a
    bucket are compared by their sketches, and each gives at most one link,
    to the first text it hangs together with.
    """
    first = [F.struct(F.lit(run).alias("run"), F.lit(i).alias("at"), F.element_at("sketch", i + 1).alias("value"))
             for run, i in first_positions()]
    nodes = texts.select("key", F.explode(F.array(*first)).alias("step")).select(
        "key", F.xxhash64("step.run", "step.at", "step.value").alias("node"))
    small = None
    for level in range(1, DEPTH + 1):
        nodes = materialize(nodes, "paths")
        sizes = nodes.groupBy("node").count().where("count > 1")
        shared = nodes.join(sizes, "node")
        done = shared if level == DEPTH else shared.where(F.col("count") <= BUCKET)
        small = done if small is None else small.unionByName(done)
        if level < DEPTH:
            # Every node draws its own positions; texts with equal values there go on together.
            drawn = F.filter(F.sequence(F.lit(1), F.lit(SKETCH)), lambda i: F.pmod(F.xxhash64("node", i), F.lit(1 << 20))
                             < int((1 << 20) / (SIMILARITY * SKETCH)))
            nodes = (shared.where(F.col("count") > BUCKET).join(texts, "key")
                     .select("key", "sketch", "node", F.explode(drawn).alias("at"))
                     .select("key", F.xxhash64("node", "at", F.element_at("sketch", F.col("at"))).alias("node")))

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        sketch = np.stack(bucket["sketch"].to_numpy())
        linked = np.zeros((len(sketch), len(sketch)), bool)
        for i in range(0, len(sketch), 64):
            linked[i:i + 64] = (sketch[i:i + 64, None] == sketch[None]).mean(axis=2) >= SKETCH_AGREEMENT
        root = _roots(linked)
        key = bucket["key"].to_numpy()
        return pd.DataFrame({"key": key, "other": key[root]})[root != np.arange(len(root))]

    blocks = F.ceil(F.col("count") / BUCKET)
    dealt = _block_pairs(small.join(texts, "key"), F.pmod(F.xxhash64("key"), blocks), _numbers(blocks)).select("node", "low", "high", "key", "sketch")
    return _grouped(dealt, ["node", "low", "high"], compare, "key string, other string").distinct()


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of two different sets, exactly; the diagonal has no meaning."""
    n = len(sets)
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)
    held = np.diff(np.append(start, len(values)))
    common = np.zeros((n, n), np.float32)
    often = held > 16
    # A shingle of many texts is a column of a matrix product, a rarer one gives its few pairs.
    columns = np.flatnonzero(often)
    for i in range(0, len(columns), 2048):
        part = columns[i:i + 2048]
        rows = np.concatenate([owner[start[c]:start[c] + held[c]] for c in part])
        table = np.zeros((n, len(part)), np.float32)
        table[rows, np.repeat(np.arange(len(part)), held[part])] = 1
        common += table @ table.T
    pairs = np.zeros(n * n, np.int32)
    for size in range(2, 17):
        at = start[held == size]
        for a in range(size if len(at) else 0):
            for b in range(size):
                if a != b:
                    pairs += np.bincount(owner[at + a] * n + owner[at + b], minlength=n * n).astype(np.int32)
    return common.astype(np.int32) + pairs.reshape(n, n)


def dealt_by_size(members: DataFrame) -> DataFrame:
    """Members of each group in pairs of blocks, such that every two that can be similar meet in just one pair.

    The larger of two similar sets has at most 1 / ``SIMILARITY`` times as many
    shingles. A group of several blocks is cut into classes of sizes that grow
    by a little more than that, and only blocks of the same class or of
    neighbouring ones meet.
    """
    shingles = F.length("shingles") / 8
    step = math.log(1 / SIMILARITY) + 1e-9
    classed = members.withColumn("size_class", F.floor(F.log(shingles) / step))

    def blocks(texts: Column, total: Column) -> Column:
        return F.greatest(F.ceil(texts / BLOCK_TEXTS), F.ceil(total / BLOCK_SHINGLES))

    by_class = classed.groupBy("component", "size_class").agg(F.count("*").alias("texts"), F.sum(shingles).alias("total"))
    sizes = by_class.groupBy("component").agg(
        blocks(F.sum("texts"), F.sum("total")).alias("needed"),
        F.map_from_entries(F.collect_list(F.struct("size_class", blocks(F.col("texts"), F.col("total"))))).alias("blocks"))
    group = classed.join(sizes, "component")

    def block(size_class: Column, number: Column) -> Column:
        return size_class * (1 << 32) + number

    at, single = F.col("size_class"), F.col("needed") == 1
    own = block(at, F.pmod(F.xxhash64("key"), F.try_element_at("blocks", at)))
    near = F.transform(F.array(at - 1, at, at + 1), lambda c: F.transform(_numbers(F.try_element_at("blocks", c)), lambda i: block(c, i)))
    zero = F.lit(0).cast("long")
    dealt = _block_pairs(group, F.when(single, zero).otherwise(own), F.when(single, F.array(zero)).otherwise(F.flatten(near)))
    return dealt.select("component", "low", "high", "own", "key", "shingles")


def exact_links(members: DataFrame) -> DataFrame:
    """Compare the texts of each group exactly: ``key``, ``n_links`` and ``other``, one row per text and block pair.

    ``members`` has ``component``, ``key`` and ``shingles``. ``n_links`` counts
    the similar texts met there, each pair of texts once; ``other`` is the first
    text of the block pair that the text hangs together with.
    """

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        size = np.array([len(x) for x in sets])
        common = _overlaps(sets)
        similar = common >= SIMILARITY * (size[:, None] + size[None] - common) - 1e-9
        np.fill_diagonal(similar, False)
        root, key = _roots(similar), group["key"].to_numpy()
        if group["low"].iloc[0] != group["high"].iloc[0]:  # links inside a block are counted where it meets itself
            own = group["own"].to_numpy()
            similar &= own[:, None] != own[None]
        return pd.DataFrame({"key": key, "n_links": similar.sum(axis=1), "other": key[root]})

    return _grouped(dealt_by_size(members), ["component", "low", "high"], compare, "key string, n_links long, other string")


def text_sketches(keyed: DataFrame) -> DataFrame:
    """Sketch of each distinct text of five words or more: ``key`` and ``sketch``, from rows with ``key`` and ``text``.

    Short texts are left out after the grouping. Spark would test an earlier
    condition on a sketch of its own, with a second Python worker for each task.
    """
    sketch = F.pandas_udf(sketches, "array<int>")
    found = keyed.select("key", sketch("text").alias("sketch")).groupBy("key").agg(F.first("sketch").alias("sketch"))
    return found.where("sketch is not null")


def similar_texts(texts: DataFrame) -> DataFrame:
    """Texts with similar ones: ``key``, ``n_links`` (similar different texts) and ``class_key``.

    ``texts`` needs a column ``text``. A class holds all texts that hang
    together by links; ``class_key`` is its least key. Texts without a similar
    one, and texts under five words, are not in the result.
    """
    keyed = texts.select(text_key(F.col("text")).alias("key"), "text")
    sketched = materialize(text_sketches(keyed), "sketches")
    groups = materialize(connected_components(candidate_links(sketched)), "groups")
    # Every task first merges the copies it reads, so a text that fills many rows doesn't travel with each of them.
    found = keyed.groupBy("key").agg(F.first("text").alias("text")).join(groups, F.col("key") == F.col("node"))
    sets = F.pandas_udf(shingle_sets, "binary")
    members = materialize(found.select("component", "key", sets("text").alias("shingles")), "members")
    links = materialize(exact_links(members), "links")
    classes = connected_components(links.select("key", "other"))
    counted = links.groupBy("key").agg(F.sum("n_links").alias("n_links")).where("n_links > 0")
    return counted.join(classes, F.col("key") == F.col("node")).select("key", "n_links", F.col("component").alias("class_key"))


def keep_one_per_class(documents: DataFrame) -> DataFrame:
    """One document of each class of copies and similar texts: the one with the least doc_id, with all its columns.

    Ties are settled by the other columns; NULL ids come last. NULL texts
    count as empty, and all empty texts are copies of each other.
    """
    similar = materialize(similar_texts(documents), "similar")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id",
                           F.struct(*(F.col(f"`{x}`") for x in documents.columns)).alias("row"))).alias("document")
    # One document per text first: copies are merged by the tasks that read them.
    texts = documents.groupBy(text_key(F.col("text")).alias("_key")).agg(first)
    classed = texts.join(similar, F.col("_key") == F.col("key"), "left")
    return classed.groupBy(F.coalesce("class_key", "_key").alias("class")).agg(F.min("document").alias("document")) \
                  .select("document.row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every row of ``documents``: doc_id, class_id, n_links and n_copies.

    ``class_id`` is the least doc_id among all copies and similar texts that
    hang together, ``n_links`` the number of different texts similar to the
    row's, and ``n_copies`` the number of rows with exactly its text.
    """
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).select("doc_id", "text")
    similar = materialize(similar_texts(documents), "similar")
    rows = documents.select("doc_id", text_key(F.col("text")).alias("text_key"))
    copies = rows.groupBy("text_key").agg(F.count("*").alias("n_copies"), F.min("doc_id").alias("least_id"))
    classed = materialize(copies.join(similar, F.col("text_key") == F.col("key"), "left").select(
        "text_key", "n_copies", "least_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("class_key", "text_key").alias("class_key")), "classes")
    least = classed.groupBy("class_key").agg(F.min("least_id").alias("class_id"))
    return rows.join(classed.join(least, "class_key"), "text_key").select("doc_id", "class_id", "n_links", "n_copies")
