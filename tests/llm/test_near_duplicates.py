"""Near duplicates against brute force: copies, long texts, recall at the similarity, clashing column names.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from policyflow.llm import decontaminate, jaccard_join


def _words(count: int, chance: random.Random) -> list[str]:
    return ["".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(count)]


def _shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    chance = random.Random(3)
    texts = pd.Series([" ".join(_words(n, chance)) for n in (3, 40, 900, 5, 300)] + ["x" * 700 + " a b c d e f", None, ""])
    whole = jaccard_join.sketches(texts), jaccard_join.shingle_sets(texts)
    monkeypatch.setattr(jaccard_join, "PIECE_BYTES", 150)
    for a, b in zip(whole[0], jaccard_join.sketches(texts), strict=True):
        assert (a is None and b is None) or np.array_equal(a, b)
    assert whole[1].tolist() == jaccard_join.shingle_sets(texts).tolist()


def test_each_text_is_sketched_once(spark, tmp_path):
    """One Python step per task; texts under five words and NULL have no sketch, and copies share one."""
    texts = [("a", "one two three four five"), ("a", "one two three four five"), ("b", "too short"), ("c", None), ("d", "f g h i j k")]
    spark.createDataFrame(texts, "key string, text string").write.parquet(f"{tmp_path}/texts")
    found = jaccard_join.text_sketches(spark.read.parquet(f"{tmp_path}/texts"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert {r["key"]: r["sketch"] for r in found.collect()} == {
        key: x.tolist() for (key, _), x in zip(texts, jaccard_join.sketches(pd.Series([x for _, x in texts])), strict=True) if x is not None}
    assert found.count() == 2


def test_links_of_pairs_just_above_the_similarity(spark, monkeypatch):
    """300 texts, each with one close variant, in small blocks and buckets: the links equal those of brute force."""
    monkeypatch.setattr(jaccard_join, "BUCKET", 20)
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 3)
    chance = random.Random(8)
    texts = []
    for _ in range(300):
        words = _words(200, chance)
        changed = list(words)
        for at in chance.sample(range(200), chance.choice([1, 3, 4, 5])):
            changed[at] = "changed"
        texts += [" ".join(words), " ".join(changed)]
    sets = [_shingles(x) for x in texts]
    expected = sum(len(a & b) >= 0.8 * len(a | b) for a, b in zip(sets[::2], sets[1::2], strict=True))
    assert 100 < expected < 300
    found = jaccard_join.similar_texts(spark.createDataFrame([(x,) for x in texts], "text string")).collect()
    assert len(found) == 2 * expected and {r["n_links"] for r in found} == {1}


def test_only_sets_of_similar_size_meet(spark, monkeypatch):
    """A chain of 150 sets, each a beginning of the next: no link of brute force is lost, and most blocks never meet."""
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 5)
    sizes = [*range(1, 40), *range(40, 1150, 10)]
    rows = [("g", f"{n:04}", np.arange(n, dtype=np.uint64).tobytes()) for n in sizes] + [("h", "x", np.arange(4, dtype=np.uint64).tobytes()),
                                                                                        ("h", "y", np.arange(5, dtype=np.uint64).tobytes())]
    members = spark.createDataFrame(rows, "component string, key string, shingles binary")
    found = {r["key"]: r["n"] for r in jaccard_join.exact_links(members).groupBy("key").agg(F.sum("n_links").alias("n")).collect()}
    expected = {f"{n:04}": sum(m != n and min(m, n) >= 0.8 * max(m, n) for m in sizes) for n in sizes}
    assert found == expected | {"x": 1, "y": 1}
    dealt = jaccard_join.dealt_by_size(members).where("component = 'g'")
    blocks = dealt.select("own").distinct().count()
    assert dealt.select("low", "high").distinct().count() < blocks * (blocks + 1) / 2 / 3


def test_copies_with_clashing_names_keep_one_row(spark):
    chance = random.Random(5)
    text = " ".join(_words(50, chance))
    rows = spark.createDataFrame([(i, text, i, "x") for i in range(200)] + [(500, "other", 1, None)],
                                 "doc_id long, text string, `a.b` long, row string")
    kept = jaccard_join.keep_one_per_class(rows)
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect())) == [(0, text, 0, "x"), (500, "other", 1, None)]
    items = spark.createDataFrame([("q", text)], "item_id string, text string")
    assert [r["doc_id"] for r in decontaminate.remove_contaminated(kept, items).collect()] == [500]
