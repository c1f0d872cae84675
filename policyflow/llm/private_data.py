"""Personal data in texts: patterns, and a skip-chain conditional random field on top.

Patterns find complete e-mail addresses, IP addresses, card and phone numbers.
People repeat such data in shorter forms that no pattern can tell from other
numbers: a phone number without its country code, a card number with other
separators. So every token with a digit or an at sign becomes a node of a CRF.
Neighbours are linked, and so are distant tokens with the same or similar
characters; loopy belief propagation then carries a label from the mention that
a pattern recognised to the others.
"""

from __future__ import annotations

import functools
import itertools
import os
import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: CRF labels: 0 is no personal data, the others follow KINDS.
N_LABELS = len(KINDS) + 1
#: After so many rounds of message passing its steps are halved, so that messages that swing settle too.
ROUNDS = 50
#: Least belief for a span beyond the patterns.
LEAST_BELIEF = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)(?:(?P<area>(?:\+[0-9]{1,3} )?\([0-9]{2,3}\) ?)[0-9]{3}[0-9.-]*+(?![\w@/])|[^\s0-9@]*+[0-9@]\S*)")
_EDGE = "\"'()[]{}<>,;:.!?*#$%&|=/\\"

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        n = int(digit) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from left to right, found from their at signs in time linear in the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) of complete addresses and numbers, by start and then kind."""
    found: list[Span] = [("email", *span) for span in _emails(text)]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *match.span()))
    if text.count(".") >= 3:
        found += [("ip", *match.span()) for match in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split("."))]
    if "+" in text:
        found += [("phone", *match.span()) for match in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, match[0])) <= 15]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


class SkipChainCRF:
    """Labels of tokens from their shapes, their neighbours and distant mentions of the same data."""

    def __init__(self) -> None:
        self.shapes: dict[str, np.ndarray] = {}
        self.links = {kind: np.zeros((N_LABELS, N_LABELS)) for kind in ("next", "same", "similar")}

    @staticmethod
    def features(token: str) -> tuple[str, ...]:
        digits = sum(map(str.isdigit, token))
        shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: f"{min(len(m[0]), 20)}n", token))
        letters = any(map(str.isalpha, token))
        card = not letters and 14 <= digits <= 19 and _luhn("".join(re.findall("[0-9]", token)))
        return ("any", f"shape {shape[:24]}", f"digits {min(digits, 20)}", f"letters {letters}", f"at {'@' in token}", f"card {card}")

    @staticmethod
    def nodes(tokens: list[tuple[str, int, int]]) -> list[int]:
        """The node of each token: its first mention in the text, as all mentions of one string have one label.

        Strings of under six letters and digits are too common for that; each of their mentions is a node.
        """
        first: dict[str, int] = {}
        return [first.setdefault(token, i) if sum(map(str.isalnum, token)) >= 6 else i for i, (token, _, _) in enumerate(tokens)]

    @staticmethod
    def edges(tokens: list[tuple[str, int, int]], nodes: list[int], known: Iterable[int] = ()) -> list[tuple[int, int, str]]:
        """Links between nodes: neighbours, and strings with equal or similar characters.

        Each string is linked straight to one hub, so a label reaches them all
        in two steps. The hub is a ``known`` one where there is one, else the first.
        """
        keys = ["".join(filter(str.isalnum, token)).lower() for token, _, _ in tokens]
        tails = [key[-7:] if key.isdigit() else key.partition("@")[0] for key in keys]
        hubs: dict[str, int] = {}
        for i in known:
            hubs.setdefault(keys[i], nodes[i])
            hubs.setdefault(tails[i], nodes[i])
        found = []
        for i, (key, tail) in enumerate(zip(keys, tails, strict=True)):
            if i and tokens[i][1] - tokens[i - 1][2] <= 2 and nodes[i - 1] != nodes[i]:
                found.append((nodes[i - 1], nodes[i], "next"))
            if len(key) >= 6 and nodes[i] == i:
                first = hubs.setdefault(tail, i)
                hub = hubs.get(key, first)
                if hub != i:
                    found.append((min(i, hub), max(i, hub), "same" if keys[hub] == key else "similar"))
        return list(dict.fromkeys(found))

    def unary(self, token: str) -> np.ndarray:
        total = np.zeros(N_LABELS)
        for name in self.features(token):
            if name in self.shapes:
                total = total + self.shapes[name]
        return total

    def fit(self, texts: list[tuple[list[tuple[str, int, int]], list[int]]], epochs: int = 6, rate: float = 0.3) -> SkipChainCRF:
        """Maximise the pseudo-likelihood: each label given its token and its linked labels (AdaGrad)."""
        seen: dict[object, np.ndarray] = {}

        def learn(key: object, weights: np.ndarray, step: np.ndarray) -> None:
            step = step - 1e-3 * weights
            seen[key] = seen.get(key, 1e-6) + step * step
            weights += rate * step / np.sqrt(seen[key])

        for _ in range(epochs):
            for tokens, labels in texts:
                around: list[list[tuple[str, int, bool]]] = [[] for _ in tokens]
                nodes = self.nodes(tokens)
                for a, b, kind in self.edges(tokens, nodes):
                    around[a].append((kind, labels[b], False))
                    around[b].append((kind, labels[a], True))
                for i in sorted(set(nodes)):
                    token, label, linked = tokens[i][0], labels[i], around[i]
                    rows = [self.links[kind][other] if after else self.links[kind][:, other] for kind, other, after in linked]
                    odds = self.unary(token) + sum(rows)
                    step = -np.exp(odds - odds.max())
                    step /= -step.sum()
                    step[label] += 1
                    for name in self.features(token):
                        learn(name, self.shapes.setdefault(name, np.zeros(N_LABELS)), step)
                    for (kind, other, after), row in zip(linked, rows, strict=True):
                        learn((kind, other, after), row, step)
        return self

    def beliefs(self, tokens: list[tuple[str, int, int]], known: dict[int, int]) -> np.ndarray:
        """Label probabilities of each token by loopy message passing; ``known`` labels are certain."""
        nodes = self.nodes(tokens)
        own = np.array([self.unary(token) for token, _, _ in tokens])
        for i, label in known.items():
            own[nodes[i]] = -30
            own[nodes[i], label] = 0
        edges = self.edges(tokens, nodes, known)
        if edges:
            source = np.array([[a, b] for a, b, _ in edges]).T.reshape(-1)
            target = np.array([[b, a] for a, b, _ in edges]).T.reshape(-1)
            tables = np.array([self.links[k] for _, _, k in edges])
            tables = np.exp(np.concatenate([tables, tables.transpose(0, 2, 1)]))
            half = len(edges)
            back = np.concatenate([np.arange(half, 2 * half), np.arange(half)])
            sent = np.zeros((2 * half, N_LABELS))
            for done in itertools.count():
                total = own.copy()
                np.add.at(total, target, sent)
                cavity = total[source] - sent[back]
                cavity = np.exp(cavity - cavity.max(axis=1, keepdims=True))
                new = np.log(np.einsum("ea,eab->eb", cavity, tables) + 1e-30)
                new -= new.max(axis=1, keepdims=True)
                step = (new - sent) / 2 ** (1 + done // ROUNDS)
                sent += step
                if np.abs(step).max() < 5e-3:
                    break
            np.add.at(own, target, sent)
        own = np.exp(own - own.max(axis=1, keepdims=True))
        return (own / own.sum(axis=1, keepdims=True))[nodes]


def _tokens(text: str) -> list[tuple[str, int, int]]:
    """Tokens with a digit or an at sign, without the punctuation around them.

    A number that follows its area code in brackets is one token with it.
    """
    found = []
    for match in _TOKEN.finditer(text):
        token = match[0].rstrip(_EDGE)
        start = match.start() if match["area"] else match.end() - len(match[0].lstrip(_EDGE))
        token = token[start - match.start():]
        if token:
            found.append((token, start, start + len(token)))
    return found


def _covered(tokens: list[tuple[str, int, int]], spans: list[Span]) -> dict[int, int]:
    """Labels of the tokens that overlap a span; both lists are in order of their starts."""
    known: dict[int, int] = {}
    first = 0
    for kind, start, end in spans:
        while first < len(tokens) and tokens[first][2] <= start:
            first += 1
        i = first
        while i < len(tokens) and tokens[i][1] < end:
            known.setdefault(i, KINDS.index(kind) + 1)
            i += 1
    return known


def training_texts(count: int = 800, seed: int = 11) -> list[tuple[list[tuple[str, int, int]], list[int]]]:
    """Labelled tokens of texts made up for training: personal data, its short forms, and other numbers.

    Some texts give a card or phone number only in forms that no pattern finds.
    """
    chance = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(chance.choices("0123456789", k=n))

    def number(length: int, card: bool) -> str:
        """Digits that pass the check of card numbers, or do not."""
        first = digits(length - 1)
        return first + chance.choice([x for x in "0123456789" if _luhn(first + x) == card])

    def other() -> str:
        return chance.choice([f"{int('1' + digits(chance.randint(3, 12))):,}", f"{digits(4)}-{digits(4)}",
                              f"{digits(4)}-{digits(2)}-{digits(2)}T{digits(2)}:{digits(2)}", f"{digits(2)}/{digits(2)}/{digits(4)}",
                              f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"{digits(5)}-{digits(5)}",
                              "-".join(digits(chance.randint(1, 3)) for _ in range(4)), digits(3), f"{digits(3)}, {digits(3)}", str(chance.randint(1, 99)),
                              digits(4), f"{digits(2)}.{digits(2)}", f"{digits(4)}-{digits(2)}-{digits(2)}",
                              number(chance.randint(5, 19), False), f"{digits(3)}-{digits(4)}", f"v{digits(1)}.{digits(1)}.{digits(2)}",
                              f"{digits(2)}:{digits(2)}", f"{digits(3)},{digits(3)}", f"a{digits(6)}f{digits(5)}b{digits(7)}",
                              f"@{chance.choice(['ana', 'leo', 'mia'])}{digits(2)}", f"({digits(4)})", f"{digits(2)}%"])

    texts = []
    for _ in range(count):
        said: list[tuple[str, int]] = []
        kind, whole = chance.randint(0, 4), chance.random() < 0.6
        if kind == 1:
            name = f"{chance.choice(['ana', 'leo', 'mia', 'tom'])}.{digits(2)}{chance.choice('abcdef')}{digits(2)}"
            said = [(f"{name}@mail{digits(1)}.example.com", 1)] + [(f"{name}@mail", 1)] * chance.randint(0, 2)
        elif kind == 2:
            address = ".".join(str(chance.randint(10, 255)) for _ in range(4))
            said = [(address, 2)] + [(address.replace(".", "-"), 2)] * chance.randint(0, 2)
        elif kind == 3:
            card = number(16, True)
            parted = chance.choice("/._").join(re.findall("....", card))
            said = [(card if whole else parted, 3)] + [(chance.choice([card, parted]) if whole else parted, 3)] * chance.randint(0, 2)
        elif kind == 4:
            area, local = digits(3), f"{digits(3)}-{digits(4)}"
            full = f"+1 ({area}) {local}" if whole else chance.choice([f"{area}-{local}", f"({area}) {local}", f"{area}.{local.replace('-', '.')}"])
            said = [(full, 4)] + [(chance.choice([local, f"{area}-{local}", local.replace("-", "")]), 4)] * chance.randint(0, 2)
        rest = [(other(), 0) for _ in range(chance.randint(1, 8))]
        rest += [chance.choice(rest)] * chance.randint(0, 2)
        parts = said + rest
        chance.shuffle(parts)
        text, marks = "", []
        for part, label in parts:
            text += chance.choice(["", "word ", "some more words "])
            marks.append((KINDS[label - 1] if label else "", len(text), len(text) + len(part)))
            text += part + " "
        tokens = _tokens(text)
        known = _covered(tokens, [mark for mark in marks if mark[0]])
        texts.append((tokens, [known.get(i, 0) for i in range(len(tokens))]))
    return texts


@functools.cache
def mention_model() -> SkipChainCRF:
    """The CRF fitted to the training texts."""
    return SkipChainCRF().fit(training_texts())


def private_spans(text: str | None, model: SkipChainCRF) -> list[tuple[str, int, int, bool]]:
    """All spans of a text in order: kind, start, end (code points) and whether a pattern found it.

    Every text with a digit or an at sign is judged, also when no pattern finds anything in it.
    """
    if not text:
        return []
    base = pattern_spans(text)
    found = [(*span, True) for span in base]
    tokens = _tokens(text)
    known = _covered(tokens, base)
    if len(known) < len(tokens):
        for i, belief in enumerate(model.beliefs(tokens, known)):
            label = int(belief.argmax())
            if i not in known and label and belief[label] >= LEAST_BELIEF:
                found.append((KINDS[label - 1], tokens[i][1], tokens[i][2], False))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def find_private_data(text: Column) -> Column:
    """Array of the personal data in a text: kind, start, end and ``base``. NULL has none."""
    model = mention_model()

    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [dict(zip(("kind", "start", "end", "base"), span, strict=True)) for span in private_spans(x, model)])

    return F.pandas_udf(found, "array<struct<kind: string, start: long, end: long, base: boolean>>")(text)


def mask_private_data(text: Column) -> Column:
    """The text with each stretch of personal data replaced by its kind, as in ``[EMAIL]``. NULL stays NULL."""
    model = mention_model()

    def masked(text: str | None) -> str | None:
        spans = private_spans(text, model)
        parts, end = [], 0
        for kind, start, stop, _ in spans:
            if start >= end:
                parts += [text[end:start], f"[{kind.upper()}]"]
            end = max(end, stop)
        return "".join([*parts, text[end:]]) if spans else text

    def all_masked(texts: pd.Series) -> pd.Series:
        return texts.map(masked).astype(object)

    return F.pandas_udf(all_masked, "string")(text)


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every row of ``documents``, from its whole text.

    Counts and ``base_sha256`` describe what the patterns found; ``spans``
    lists all spans as kind:start:end. Rows are independent, without a shuffle.
    """
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    found = documents.select("doc_id", find_private_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda x: x["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
