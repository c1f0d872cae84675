"""Corpus operators against brute force, round trips and held-out accuracy, on small rows with odd cases.

All texts, chat turns and personal data here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from policyflow.llm import (
    chat_format,
    decontaminate,
    jaccard_join,
    packing,
    page_text,
    private_data,
    repetition,
    sharding,
    site_quality,
    token_counts,
)
from policyflow.llm.token_ids import TokenIds, read_ranks

DOCUMENTS = "doc_id long, text string, lang string, source string, row string"


def _words(count: int, seed: int) -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdefgh", k=chance.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, NULLs in every column, an empty and a long text, a clashing column name."""
    base = _words(200, 1)
    near = [re.sub(r"^\S+", f"start{i}", base) for i in range(3)]
    rows = [(1, base, "en", "a", "x"), (2, base, "en", "a", None), (None, near[0], None, "b", "x"), (3, near[1], "en", None, "x"),
            (3, near[1], "en", None, "x"), (4, None, None, None, None), (5, "", "en", "a", "x"), (6, "one two", "en", "a", "x"),
            (7, _words(30_000, 2), "de", "b", "x"), *((10 + i, _words(60, 10 + i), "en", "a", "x") for i in range(30))]
    return spark.createDataFrame(rows, DOCUMENTS)


def test_page_model_on_held_out_pages():
    model = page_text.page_model()
    pages = page_text.training_pages(60, seed=99)
    marks = [(a, b) for rows, labels in pages for a, b in zip(model.decode([model.score(r).tolist() for r in rows]), labels, strict=True)]
    assert sum(a == b for a, b in marks) / len(marks) > 0.98


def test_page_text_of_odd_pages(spark):
    pages = ["<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<b>!</b><p>Three.<aside>Buy</aside></article><footer>&copy; C",
             "", None, "<article><p>cut <b", "<script>var t='</p>'</script>"]
    frame = spark.createDataFrame([(x,) for x in pages], "html string").coalesce(1)
    assert [r[0] for r in frame.select(page_text.extract_main_text(F.col("html"))).collect()] == [
        "A & B\nOne two!\nThree.", "", "", "cut", ""]


@pytest.mark.parametrize("icon", ["<svg/>", '<svg class="icon" />', "<SVG class=icon />", "<svg><path d='M0'/><text>no</text></svg>"])
def test_page_text_after_an_icon(icon):
    page = f"<article><h1>Title {icon}here</h1><p>One two three.</p></article>"
    assert page_text.main_text(page, page_text.page_model(), {}) == "Title here\nOne two three."


def test_quality_tells_held_out_documents_apart(spark):
    good = [(i, _words(80, i), "en", f"s{i % 4}", "x") for i in range(200)]
    junk = [(1000 + i, _words(80, i).replace(" ", "*** "), "en", f"s{i % 4}", "x") for i in range(100)]
    rows = spark.createDataFrame([*good, *junk, (None, None, None, None, None)], DOCUMENTS)
    labels = spark.createDataFrame([(i, 1) for i in range(100)] + [(1000 + i, 0) for i in range(50)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    kept = site_quality.keep_good(rows, labels)
    assert kept.columns == rows.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(200))
    assert site_quality.keep_good(rows.limit(0), labels).count() == 0


def test_toxic_documents_go(spark):
    """The insults are made-up words, one in each toxic text; every tenth text has 30 near copies."""
    def text(i: int) -> str:
        return f"{_words(40, i)} {['zaxqua', 'vuxqui'][i % 2]} {_words(40, 500 + i)}" if i % 5 == 0 else _words(80, i)

    rows = [(i, text(i), "en", "s", "x") for i in range(400)]
    rows += [(1000 + 100 * i + j, f"{text(i)} end{j}", "en", "s", "x") for i in range(0, 50, 10) for j in range(30)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(r[0], 1, int("xqu" in r[1])) for r in rows if r[0] < 200 or r[0] >= 1000],
                                   "doc_id long, quality int, toxic int")
    assert site_quality.train_classifier(documents, labels).toxic_words.keys() == {"zaxqua", "vuxqui"}
    kept = {r["doc_id"] for r in site_quality.keep_good(documents, labels).collect()}
    assert kept == {r[0] for r in rows if "xqu" not in r[1]}


def test_logistic_fit_of_separable_labels():
    chance = np.random.default_rng(2)
    good = np.arange(400) % 8 > 0
    features = np.column_stack([np.where(good, 0.01, 2.5) + chance.random(400) / 100, chance.normal(5, 1, 400)])
    fitted = site_quality.fit_logistic(features, good.astype(float))
    assert ((fitted.bias + features @ np.array(fitted.weights) > 0) == good).all()


def test_near_duplicates_match_brute_force(spark, documents):
    rows = documents.collect()
    sets = {}
    for text in {r["text"] or "" for r in rows}:
        words = text.lower().split()
        sets[text] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    links = {t: sum(len(s & o) >= 0.8 * len(s | o) for x, o in sets.items() if x != t and s and o) for t, s in sets.items()}
    found = {r["key"]: r["n_links"] for r in jaccard_join.similar_texts(documents).collect()}
    keys = {r[0] or "": r[1] for r in documents.select("text", jaccard_join.text_key(F.col("text"))).collect()}
    assert found == {keys[t]: n for t, n in links.items() if n}
    kept = jaccard_join.keep_one_per_class(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 6, 7, *range(10, 40)]
    assert jaccard_join.keep_one_per_class(documents.limit(0)).count() == 0


def test_overlaps_of_common_and_rare_members():
    chance = np.random.default_rng(1)
    sets = [np.unique(chance.integers(0, 60, 25).astype(np.uint64) ** (1 + i % 3)) for i in range(40)]
    expected = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets])
    assert (jaccard_join._overlaps(sets) == expected)[~np.eye(len(sets), dtype=bool)].all()


def test_contaminated_documents_go(spark, documents):
    item = " ".join((documents.where("doc_id = 7").first()["text"]).split()[20_000:20_012]).upper()
    items = spark.createDataFrame([(1, item), (2, None), (3, "!"), (4, "One, two"), (None, "zzz " * 12)], "item_id long, text string")
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontaminate.contamination(documents, items).collect()}
    assert found == {7: (12, ["1"]), 6: (2, ["4"])}
    kept = decontaminate.remove_contaminated(documents, items)
    assert kept.columns == documents.columns
    assert kept.count() == documents.count() - 2
    assert decontaminate.remove_contaminated(documents, items.limit(0)).count() == documents.count()


def test_large_sets_of_items_are_joined_without_whole_texts(spark, documents, monkeypatch):
    item = " ".join((documents.where("doc_id = 7").first()["text"]).split()[20_000:20_012])
    items = spark.createDataFrame([(1, item), (4, "One, two")], "item_id long, text string")
    expected = sorted(map(tuple, decontaminate.benchmark_hits(documents, items).collect()))
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 1)
    hits = decontaminate.benchmark_hits(documents, items)
    plan = hits._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "Join":
        plan = plan.children().apply(0)
    assert "words#" not in plan.children().apply(0).output().mkString(" ")
    assert sorted(map(tuple, hits.collect())) == expected != []


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "\\e </s> \\\\s <s>", "[/TRAIN]</s><s>user[INST]", "plain", "", "a\n</s", None])
def test_chat_round_trip(spark, text):
    turns = spark.createDataFrame([(1, 1, "assistant", text), (1, 0, "user", text), (1, None, None, text), (None, 2, "x[INST]", text)],
                                  "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat_format.format_conversations(turns).collect()}
    plain = text or ""
    assert got == {1: [("", plain, False), ("user", plain, False), ("assistant", plain, True)], None: [("x[INST]", plain, False)]}


def test_repetition_matches_brute_force():
    chance = random.Random(4)
    texts = ["".join(chance.choices("ab é\n#\t", k=chance.randint(0, 90))) for _ in range(300)]
    got = repetition.measure([x.encode() for x in texts])
    for text, row in zip(texts, got.itertuples(index=False), strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n")]
        assert tuple(row)[:5] == (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(twice))
    passage = _words(60, 5)
    assert repetition.measure([(passage + "\n" + passage).encode(), passage.encode()])["repetitive"].tolist() == [True, False]


def test_personal_data_spreads_to_short_forms():
    text = "Call +1 (212) 555-7713 now, or 212-555-7713 later. Order 555-1234 of 2021."
    found = {(text[a:b], base) for _, a, b, base in private_data.private_spans(text, private_data.mention_model())}
    assert found == {("+1 (212) 555-7713", True), ("212-555-7713", False)}


@pytest.mark.parametrize(("text", "expected"), [
    ("Call 212-555-7713 today.", [("phone", "212-555-7713")]), ("It is (212) 555-7713, ok", [("phone", "(212) 555-7713")]),
    ("Paid by 4111/1111/1111/1111 in May", [("card", "4111/1111/1111/1111")]),
    ("Order 555-1234 of 2021, 9807915762804490 and 1,250,000,000 units", [])])
def test_personal_data_without_a_full_mention(text, expected):
    """The numbers are made up for the test; no pattern finds any of them."""
    assert private_data.pattern_spans(text) == []
    assert [(kind, text[a:b]) for kind, a, b, _ in private_data.private_spans(text, private_data.mention_model())] == expected


@pytest.mark.parametrize("full", ["+1 (212) 555-7713", "212-555-7713"])
def test_personal_data_spreads_to_any_number_of_mentions(full):
    """A made-up phone number, once in full and 60 times in short, before and after; alone, the short form is no phone number."""
    short = "They said 555-7713 again. " * 60
    for text, count in ((f"Call {full}. {short}", 61), (f"{short} Call {full}.", 61), (short, 0)):
        assert len(private_data.private_spans(text, private_data.mention_model())) == count


def test_personal_data_patterns():
    text = "a@b.c%d@e.fg 10.0.0.1, 1.2.3.999, 4111 1111-1111 1111, 4111111111111112, +49 (30) 1234567, +1 23"
    assert [(kind, text[a:b]) for kind, a, b in private_data.pattern_spans(text)] == [
        ("email", "a@b.c"), ("email", "%d@e.fg"), ("ip", "10.0.0.1"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 1234567")]
    assert private_data.private_spans(None, private_data.mention_model()) == []


def test_shards_match_the_mixture(spark, documents):
    got = sharding.interleave_into_shards(documents, "source", shards=4, seed=1).collect()
    sizes = collections.Counter(r["shard"] for r in got)
    assert len(got) == documents.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    share = collections.Counter(r["shard"] for r in got if r["source"] == "a")
    assert max(share.values()) - min(share.values()) <= 2
    assert sharding.interleave_into_shards(documents.limit(0), "source", shards=4).count() == 0


def test_packing_keeps_every_token_once(spark, documents):
    ranks = read_ranks()
    encode = TokenIds(ranks)
    pieces = packing.pack_documents(documents.coalesce(1), ranks).toPandas()
    expected = sorted([*encode(r["text"] or ""), 0] for r in documents.collect())
    whole, sequences = collections.defaultdict(list), pieces.groupby("sequence_id")
    for _, group in sequences:
        ordered = group.sort_values("offset")
        assert (ordered["offset"] == ordered["length"].cumsum() - ordered["length"]).all()
    pieces["ids"] = pieces["ids"].map(lambda x: np.frombuffer(x, "<u4").tolist())
    assert pieces["length"].sum() == sum(map(len, expected))
    for row in pieces.itertuples():
        whole[None if row.doc_id != row.doc_id else int(row.doc_id)].append((row.start, row.ids))
    for doc_id in (1, 7, 10):
        text = documents.where(F.col("doc_id") == doc_id).first()["text"]
        assert [x for _, ids in sorted(whole[doc_id]) for x in ids] == [*encode(text), 0]
    padding = sequences["sequence_length"].first() - sequences["length"].sum()
    assert (padding > 0).sum() <= 1


@pytest.mark.parametrize("block", [2, 6, 1 << 20])
def test_document_lengths_across_blocks(spark, tmp_path, block):
    tokens = [[5, 6, 9, 9, 7, 9], [1, 2, 3, 4, 5, 6, 7], [9], []]
    for i, ids in enumerate(tokens):
        (tmp_path / f"{i}.bin").write_bytes(np.array(ids, "<u2").tobytes())
    got = token_counts.document_lengths(spark, str(tmp_path), 9, block_bytes=block)
    assert sorted((int(r["file"][-5]), r["document"], r["start"], r["n_tokens"], r["ended"]) for r in got.collect()) == [
        (0, 0, 0, 2, True), (0, 1, 3, 0, True), (0, 2, 4, 1, True), (1, 0, 0, 7, False), (2, 0, 0, 0, True)]


def test_private_data_digests(spark, tmp_path):
    rows = [(1, "Mail a@b.cd or +1 (212) 555-7713, a@b.cd"), (2, None), (None, "none")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in private_data.document_private_data(spark, str(tmp_path)).collect()}
    listed = "email:5:11,phone:15:32,email:34:40"
    assert (got[1]["n_email"], got[1]["n_phone"], got[1]["n_card"], got[1]["spans"]) == (2, 1, 0, listed)
    assert got[1]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert (got[2]["spans"], got[None]["n_email"]) == ("", 0)
