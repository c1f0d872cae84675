"""Benchmark decontamination: find and remove documents that quote test items.

The test items become a hash set of word windows, small enough to broadcast.
Every document is cut into words once; each word position hashes the window
that starts there and looks it up in the set. A hit is verified on the words
themselves, so equal hashes of different text never count.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words in a window; an item with fewer words is one window of all its words.
WINDOW = 10
#: Up to so many item windows (about 200 MB of hashes and text) are broadcast.
BROADCAST_WINDOWS = 1_000_000

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised_words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII characters, with A-Z in lower case.

    NULL and texts without words give an empty array.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(lowered, F.lit(_WORD), F.lit(0))


def _gram(words: Column | str, start: Column | int, size: int) -> list[Column]:
    return [F.get(words, start + F.lit(i)) for i in range(size)]


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the test items: ``size``, ``item_hash``, ``item_window`` (its words, each
    followed by a space) and ``items``, the ids of the items that hold it.

    Items without words have no window; NULL ids are left out of ``items``.
    """
    words = items.select("item_id", normalised_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    starts = words.select("item_id", "words", size.alias("size"),
                          F.explode(F.sequence(F.lit(1), F.size("words") - size + 1)).alias("start"))
    grams = starts.select("item_id", "size", F.slice("words", F.col("start"), F.col("size")).alias("gram"))
    hashed = F.lit(None).cast("long")
    for n in range(1, window + 1):
        hashed = F.when(F.col("size") == n, F.xxhash64(*_gram("gram", F.lit(0), n))).otherwise(hashed)
    return (grams.withColumn("item_window", F.concat(F.array_join("gram", " "), F.lit(" ")))
            .withColumn("item_hash", hashed)
            .groupBy("size", "item_hash", "item_window").agg(F.collect_set("item_id").alias("items")))


def benchmark_hits(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every place where a document holds a window of a test item.

    Returns ``doc_id``, ``text_hash`` (which tells texts with the same id
    apart), ``start`` (word index from 0), ``size`` and ``items``, one row per
    place. The set of windows is broadcast when its counted size is within
    ``BROADCAST_WINDOWS``, and only hits leave the scan of the documents; a
    larger set is joined by shuffling the documents' windows, each with its
    hash and its own words only.
    """
    wanted = item_windows(items, window).withColumnRenamed("size", "item_size")
    counts = wanted.groupBy("item_size").count().collect()  # one row per window size
    sizes = sorted(row["item_size"] for row in counts) or [window]
    small = sum(row["count"] for row in counts) <= BROADCAST_WINDOWS
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             normalised_words(F.col("text")).alias("words"))
    # The outer form spares a filter that would cut every text into words once more.
    places = words.select("*", F.posexplode_outer("words").alias("start", "word"))
    start = F.col("start")
    if len(sizes) == 1:
        places = places.withColumns({"size": F.lit(sizes[0]), "hash": F.xxhash64(*_gram("words", start, sizes[0]))})
    else:
        of_size = [F.struct(F.lit(n).alias("size"), F.xxhash64(*_gram("words", start, n)).alias("hash")) for n in sizes]
        places = places.select("*", F.inline(F.array(*of_size)))
    size = F.col("size")
    places = places.where(start + size <= F.size("words"))
    # Equal hashes are checked on the words: both texts have as many words, each followed by a space.
    text = F.concat(F.array_join(F.slice("words", start + 1, size), " "), F.lit(" "))
    if small:
        wanted = F.broadcast(wanted)
    else:
        places = places.select("doc_id", "text_hash", "start", "size", "hash", text.alias("text"))
        text = F.col("text")
    found = places.join(wanted, (F.col("hash") == F.col("item_hash")) & (size == F.col("item_size")))
    return found.where(text.startswith(F.col("item_window"))).select("doc_id", "text_hash", "start", "size", "items")


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per contaminated text: ``doc_id``, ``text_hash``, ``n_hit`` and sorted ``items``.

    ``n_hit`` counts the words inside any hit, each once, however hits overlap.
    """
    hits = benchmark_hits(documents, items, window).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(F.struct("start", "size"))).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.col("items").cast("array<string>"))))).alias("items"))
    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(total: Column, place: Column) -> Column:
        end = F.greatest(total["end"], place["start"] + place["size"])
        return F.struct((total["words"] + end - F.greatest(total["end"], place["start"])).alias("words"), end.alias("end"))

    covered = F.aggregate("places", nothing, add, lambda total: total["words"])
    return hits.select("doc_id", "text_hash", covered.cast("long").alias("n_hit"), "items")


def _same_text(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def remove_contaminated(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any test item, with all their columns.

    Every copy of a contaminated text goes. NULL texts, texts without words
    and documents with a NULL id are judged like any other; an empty set of
    items removes nothing.
    """
    found = contamination(documents, items, window).select("doc_id", "text_hash")
    keyed = documents.select(F.struct(*(F.col(f"`{x}`") for x in documents.columns)).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return keyed.join(found, _same_text(keyed, found), "left_anti").select("row.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of ``benchmark`` items found in every row of ``documents``.

    ``n_words`` and ``n_hit`` count a document's words and those inside a
    quoted window, ``n_items`` and ``items_sha256`` describe the quoted items
    (their ids sorted as text and joined by commas). Texts are read whole;
    NULL texts have no words, and repeated rows each get their own row.
    """
    documents, items = (spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    found = contamination(documents, items)
    counted = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                               F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD))
                               .cast("long").alias("n_words"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(found, _same_text(counted, found), "left").select(
        counted["doc_id"], "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
