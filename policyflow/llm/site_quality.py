"""Document quality from the text and from the site it comes from.

A logistic classifier on the shape of the text, and on words that mark toxic
documents, gives each document its own evidence. Grouped aggregation turns that evidence into a good share per host
and per path of a host, each shrunk towards the level above: a site with few
documents stays near the overall share, a large one speaks for itself. How
strongly to shrink is estimated from how much sites differ (empirical Bayes).
A document's verdict adds its own evidence to its site's prior.
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass, field, replace
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.session import materialize

#: The classifier is fitted to at most so many labelled documents, drawn by a hash of their ids.
LABELLED_DOCUMENTS = 20_000
#: Least probability of being good for a document to stay.
LEAST_QUALITY = 0.5

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SIGNS = rb"#*$%&|<>!=_~^{}[]\/@+"
DIGITS = b"0123456789"
_WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[str]:
    """Runs of letters in lower case. NULL has none."""
    return set(_WORD.findall((text or "").lower()))


def text_features(text: str | None) -> tuple[float, ...]:
    """Shape of a text: length, word length, and shares of capitals, signs, digits and repeated neighbours.

    NULL counts as empty. Every feature lies between 0 and about 10.
    """
    words = (text or "").split()
    data = (text or "").encode()
    chars = max(len(data), 1)

    def share(letters: bytes) -> float:
        return 10 * (len(data) - len(data.translate(None, letters))) / chars

    repeated = sum(map(eq, words, islice(words, 1, None)))
    return (math.log10(chars), min(chars / max(len(words), 1), 40.0) / 4, share(CAPITALS), share(SIGNS), share(DIGITS),
            10 * repeated / max(len(words), 1))


def features(text: str | None, toxic_words: dict[str, float]) -> tuple[float, ...]:
    """Shape of a text and, from 0 to 10, the evidence of the toxic words in it."""
    evidence = sum(toxic_words[word] for word in distinct_words(text) & toxic_words.keys()) if toxic_words else 0.0
    return (*text_features(text), min(evidence, 10.0))


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on :func:`text_features` and the evidence of toxic words.

    ``toxic_words`` has the log-likelihood ratio of each word that marks toxic documents.
    """

    bias: float
    weights: tuple[float, ...]
    toxic_words: dict[str, float] = field(default_factory=dict)

    def log_odds(self, text: Column) -> Column:
        """The classifier's evidence for a column of texts, between -15 and 15; blank texts get -15."""

        def scored(texts: pd.Series) -> pd.Series:
            rows = np.array([features(x, self.toxic_words) for x in texts]).reshape(len(texts), len(self.weights))
            odds = self.bias + rows @ np.array(self.weights)
            blank = np.array([not x or x.isspace() for x in texts], bool)
            return pd.Series(np.where(blank, -15.0, np.clip(odds, -15, 15)))

        return F.pandas_udf(scored, "double")(text)


def fit_logistic(features: np.ndarray, good: np.ndarray, penalty: float = 1e-2, steps: int = 100) -> TextClassifier:
    """Penalised maximum likelihood by Newton's method. Without both labels, the bias alone is fitted."""
    rows = np.column_stack([np.ones(len(good)), features])
    weights = np.zeros(rows.shape[1])

    def loss(x: np.ndarray) -> float:
        odds = rows @ x
        return float(np.logaddexp(0, odds).sum() - good @ odds + penalty / 2 * x @ x)

    if 0 < good.sum() < len(good):
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (good - p) - penalty * weights
            curve = (rows * (p * (1 - p))[:, None]).T @ rows + penalty * np.eye(len(weights))
            step = np.linalg.solve(curve, slope)
            while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-6:
                step /= 2  # a full step may overshoot where the labels are nearly separable
            weights += step
            if np.abs(step).max() < 1e-6:
                break
    elif len(good):
        weights[0] = 5 if good.all() else -5
    return TextClassifier(float(weights[0]), tuple(map(float, weights[1:])))


def find_toxic_words(labelled: DataFrame) -> dict[str, float]:
    """Words that stand in toxic documents more often than chance has it, with their log-likelihood ratios.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). Near copies agree on three
    MinHash values of their words and are counted once, or else every rare
    word of a toxic text with many copies would look toxic. A word counts when
    chance would give less than one such word in the whole vocabulary; each
    stands in several texts, so the sample of labelled texts bounds their number.
    """

    letters = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    words = labelled.select("toxic", F.array_distinct(letters).alias("words"))
    sketch = [F.array_min(F.transform("words", lambda word, i=i: F.xxhash64(F.lit(i), word))).alias(f"least{i}") for i in range(3)]
    texts = materialize(words.select("toxic", "words", *sketch).dropDuplicates(["toxic", *(f"least{i}" for i in range(3))]), "words")
    seen = texts.agg(F.count("*").alias("all"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not 0 < seen["toxic"] < seen["all"]:
        return {}
    counts = materialize(texts.select("toxic", F.explode("words").alias("word"))
                         .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")), "word-counts")
    overall, share = seen["toxic"] / seen["all"], F.col("toxic") / F.col("n")
    clean = F.col("n") - F.col("toxic")
    surprise = F.col("toxic") * F.log(share / overall) + F.when(clean > 0, clean * F.log((1 - share) / (1 - overall))).otherwise(0.0)
    ratio = F.log((F.col("toxic") + 0.5) / (seen["toxic"] + 1)) - F.log((clean + 0.5) / (seen["all"] - seen["toxic"] + 1))
    marked = counts.where((F.col("toxic") > clean) & (surprise > math.log(max(counts.count(), 1)) + 1))
    return {row["word"]: row["ratio"] for row in marked.select("word", ratio.alias("ratio")).orderBy("word").collect()}


def train_classifier(documents: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> TextClassifier:
    """Fit the text classifier to labelled documents: ``labels`` has doc_id, quality and, if known, toxic (0 or 1).

    A document is good when its quality is 1 and it is not toxic. Labels
    without an id or a quality are left out, NULL counts as not toxic, and an
    id labelled both ways as bad and toxic. Rows that share an id give one
    text. At most ``most`` labels and their features reach the driver.
    """
    toxic = F.coalesce("toxic", F.lit(0)) if "toxic" in labels.columns else F.lit(0)
    drawn = (labels.where("doc_id is not null and quality is not null")
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max(toxic).alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    labelled = materialize(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # at most ``most`` small rows
                           .groupBy("doc_id", "quality", "toxic").agg(F.max("text").alias("text")), "labelled")
    toxic_words = find_toxic_words(labelled)

    def features_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: features(x, toxic_words))

    good = (F.col("quality") > 0) & (F.col("toxic") == 0)
    rows = labelled.select(good.alias("good"), F.pandas_udf(features_of, "array<double>")("text").alias("x")).collect()
    width = len(features(None, {}))
    fitted = fit_logistic(np.array([r["x"] for r in rows]).reshape(len(rows), width), np.array([r["good"] for r in rows], float))
    return replace(fitted, toxic_words=toxic_words)


def _strength(groups: DataFrame, overall: Column | float) -> float:
    """How many documents a group's prior is worth: within-group over between-group variance.

    Method of moments on ``n`` and ``share``; groups that do not differ more
    than chance has it give a strong prior.
    """
    n, share = F.col("n"), F.col("share")
    row = groups.select(n, share, F.lit(overall).alias("centre") if isinstance(overall, float) else overall.alias("centre")) \
        .agg(F.sum(n).alias("total"), F.count("*").alias("groups"), F.sum(n * (share - F.col("centre")) ** 2).alias("between"),
             F.sum(n * F.col("centre") * (1 - F.col("centre"))).alias("within")).first()
    if not row["total"] or row["groups"] < 2:
        return 100.0
    within = max(row["within"] / row["total"], 1e-6)
    between = (row["between"] - row["groups"] * within) / row["total"]
    return float(min(max(within / max(between, 1e-9), 1.0), 1e6))


def site_priors(scored: DataFrame) -> DataFrame:
    """Good share per ``host`` and ``path``, shrunk to the host's, and that to the overall share.

    ``scored`` has host, path and ``good``, each document's own probability.
    Returns host, path and ``shift``: what the site adds to a document's
    log-odds. NULL hosts and paths are sites like any other.
    """
    paths = materialize(scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("good").alias("sum")), "paths")
    whole = paths.agg(F.sum("n"), F.sum("sum")).first()
    overall = float((whole[1] + 1) / (whole[0] + 2)) if whole[0] else 0.5
    hosts = paths.groupBy(F.col("host").alias("of")).agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")) \
                 .withColumn("share", F.col("sum") / F.col("n"))
    worth = _strength(hosts, overall)
    hosts = hosts.select("of", ((F.col("sum") + worth * overall) / (F.col("n") + worth)).alias("host_share"))
    joined = paths.withColumn("share", F.col("sum") / F.col("n")).join(hosts, F.col("host").eqNullSafe(F.col("of")))
    worth = _strength(joined, F.col("host_share"))
    share = (F.col("sum") + worth * F.col("host_share")) / (F.col("n") + worth)
    odds = F.log(share / (1 - share)) - float(np.log(overall / (1 - overall)))
    return materialize(joined.select("host", "path", odds.alias("shift")), "sites")


def score_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column) -> DataFrame:
    """Add ``quality``, the probability that a document is good, to every row.

    ``host`` and ``path`` say where a document comes from. Texts are read
    whole, twice: once for the sites' figures, once for the verdicts. NULL and
    blank texts get 0. A column named ``quality`` is replaced.
    """
    classifier = train_classifier(documents, labels)
    good = 1 / (1 + F.exp(-classifier.log_odds(F.col("text"))))
    sites = site_priors(documents.select(host.alias("host"), path.alias("path"), good.alias("good")))
    kept = [x for x in documents.columns if x != "quality"]
    rows = documents.select(F.struct(*(F.col(f"`{x}`") for x in kept)).alias("row"),
                            classifier.log_odds(F.col("text")).alias("own"), host.alias("_host"), path.alias("_path"))
    both = rows.join(sites, rows["_host"].eqNullSafe(sites["host"]) & rows["_path"].eqNullSafe(sites["path"]), "left")
    own = F.col("own")
    quality = F.when(own > -15, 1 / (1 + F.exp(-own - F.coalesce("shift", F.lit(0.0))))).otherwise(0.0)
    return both.select("row.*", quality.alias("quality"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality score does not reject, with their own columns."""
    scored = score_quality(documents.withColumnRenamed("quality", "_own"), labels, F.col("source"), F.col("lang"))
    kept = scored.where(F.col("quality") >= LEAST_QUALITY).drop("quality")
    return kept.withColumnRenamed("_own", "quality") if "quality" in documents.columns else kept


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and verdict of every row of ``documents``: doc_id, quality and ``kept``.

    The host is a document's source, its path the language section of that source.
    """
    documents, labels = (spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    scored = score_quality(documents.select("doc_id", "text", "source", "lang"), labels, F.col("source"), F.col("lang"))
    return scored.select("doc_id", "quality", (F.col("quality") >= LEAST_QUALITY).alias("kept"))
