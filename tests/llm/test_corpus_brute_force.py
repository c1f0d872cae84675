"""Chat digests, personal data patterns and benchmark quotes against plain Python, on random made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from policyflow.llm import chat_format, decontaminate, private_data


def test_chat_digests(spark):
    chance = random.Random(1)
    pieces = ["</s>", "[INST]", "[/INST]", "\\", "<s>", " ", "\n", "ok", "é", "user", "[TRAIN]"]
    chats = {i: [(chance.choice(["user", "assistant", "system"]), "".join(chance.choices(pieces, k=chance.randint(0, 9)))) for _ in range(chance.randint(1, 6))]
             for i in range(120)}
    rows = [(i, turn, role, None if text == "" else text) for i, chat in chats.items() for turn, (role, text) in enumerate(chat)]
    chance.shuffle(rows)
    found = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(found) == len(chats)
    for r in found:
        chat = chats[r["conv_id"]]
        loss = "".join(text for role, text in chat if role == "assistant")
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (len(chat), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert r["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in chat).encode()).hexdigest()


def _digits(text):
    return [int(x) for x in text if x in "0123456789"]


def _luhn(text):
    digits = _digits(text)[::-1]
    return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", _luhn),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(_digits(x)) <= 15)]


def test_personal_data_patterns_match_plain_searches():
    chance, hits = random.Random(2), 0
    pieces = [*"0123456789", *"0123456789", " ", "-", ".", "+1 (212)", "(", ")", "@", "ab", "ab.cd", "é", "\n", "4111 1111 1111 1111", "10.0.0.1"]
    for _ in range(3000):
        text = "".join(chance.choices(pieces, k=chance.randint(1, 30)))
        expected = [(kind, m.start(), m.end()) for kind, pattern, valid in PATTERNS for m in re.finditer(pattern, text) if valid(m[0])]
        order = [kind for kind, _, _ in PATTERNS]
        assert private_data.pattern_spans(text) == sorted(expected, key=lambda x: (x[1], order.index(x[0])))
        hits += len(expected)
    assert hits > 500


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_quotes_match_brute_force(spark, tmp_path):
    chance = random.Random(3)

    def said(count):
        return " ".join(chance.choices(["a", "B", "c,", "É", "é", "d-e"], k=count))

    items = [(i, chance.choice([said(14), said(10), said(4), "", None])) for i in range(25)]
    documents = [(i, chance.choice([said(60), said(8), None, "", f"{said(9)} {chance.choice(items)[1]} x {said(12)}"])) for i in range(150)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in decontaminate.document_contamination(spark, str(tmp_path)).collect()}
    assert len(found) == len(documents) and 20 < sum(r["contaminated"] for r in found.values()) < 150
    for doc_id, text in documents:
        words, hit, quoted = _words(text), set(), set()
        for item_id, item in items:
            item = _words(item)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    quoted.add(str(item_id))
        r = found[doc_id]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(words), len(hit), len(quoted), bool(hit))
        assert r["items_sha256"] == hashlib.sha256(",".join(sorted(quoted)).encode()).hexdigest()
