"""Repetition in texts: characters inside repeated word n-grams and repeated lines.

The texts of an Arrow batch are laid end to end in one byte buffer, and numpy
works on the whole buffer: polynomial prefix sums give a 64-bit hash of every
word and line, and rolling sums of word hashes give the hash of every window of
n words. A window whose hash occurred earlier in its text repeats earlier text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from policyflow.llm.word_hashes import IS_SPACE, TextBuffer, mixed

#: Largest share of a text's word characters that may repeat earlier windows of so many words.
WINDOW_LIMITS = {5: 0.30, 6: 0.29, 7: 0.28, 8: 0.27, 9: 0.26, 10: 0.25}
#: Largest share of a text's word characters that may stand in lines equal to an earlier line.
LINE_LIMIT = 0.25
#: Texts are hashed together up to so many bytes; a longer text is hashed by itself.
BLOCK_BYTES = 2_000_000

_STEP = 0xD6E8FEB86659FD93
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "repeated_line_share double, repeated_window_share double, repetitive boolean")


def measure(texts: list[bytes]) -> pd.DataFrame:
    """Counts and repetition shares of UTF-8 texts, one row per text, in order."""
    n = len(texts)
    buffer = TextBuffer(texts)
    data, ends = buffer.data, buffer.ends

    in_word = ~IS_SPACE[data]
    counted = np.zeros(len(data) + 1, np.int64)
    np.cumsum(in_word & ((data & 0xC0) != 0x80), out=counted[1:])
    first, last = buffer.words()
    chars = counted[last] - counted[first]
    text = np.searchsorted(ends, first)
    words = buffer.hashes(first, last)
    own = mixed(text.astype(np.uint64) + np.uint64(1))  # windows of different texts never match
    n_words = np.bincount(text, minlength=n)
    word_chars = np.bincount(text, chars, n)
    symbols = np.bincount(np.searchsorted(ends, np.flatnonzero(_IS_SYMBOL[data])), minlength=n)

    feeds = np.flatnonzero(data == 10)
    line_first, line_last = feeds[:-1] + 1, feeds[1:]
    line_chars = counted[line_last] - counted[line_first]
    line_first, line_last, line_chars = (x[line_chars > 0] for x in (line_first, line_last, line_chars))
    line_text = np.searchsorted(ends, line_first)
    line = buffer.hashes(line_first, line_last) + mixed(line_text.astype(np.uint64) + np.uint64(1))
    again = pd.Series(line).duplicated().to_numpy()
    dup_lines = np.bincount(line_text[again], minlength=n)
    line_share = np.bincount(line_text[again], line_chars[again], n) / np.maximum(word_chars, 1)

    def covered(at: np.ndarray, length: int) -> np.ndarray:
        """Which words stand in the windows of so many words that start at these words."""
        change = np.zeros(len(words) + 1, np.int64)
        change[at] += 1
        np.subtract.at(change, at + length, 1)
        return np.cumsum(change[:-1]) > 0

    repeat_words = np.zeros(n, np.int64)
    window_share = np.zeros(n)
    repetitive = line_share > LINE_LIMIT
    at = np.arange(len(words))
    window = own.copy()
    factor = 1
    for length in range(1, max(WINDOW_LIMITS) + 1):
        fits = at + (length - 1) < len(words)
        at, window = at[fits], window[fits]
        fits = text[at + (length - 1)] == text[at]
        at, window = at[fits], window[fits]
        factor = factor * _STEP % (1 << 64)
        window = window + words[at + (length - 1)] * np.uint64(factor)
        if length < 3:
            continue
        # Only a window that occurs twice can grow into a longer one that does.
        twice = pd.Series(mixed(window)).duplicated(keep=False).to_numpy()
        at, window = at[twice], window[twice]
        if length == 3:
            repeat_words = np.bincount(text[covered(at, length)], minlength=n)
        if length in WINDOW_LIMITS:
            later = covered(at[pd.Series(window).duplicated().to_numpy()], length)
            share = np.bincount(text[later], chars[later], n) / np.maximum(word_chars, 1)
            window_share = np.maximum(window_share, share)
            repetitive = repetitive | (share > WINDOW_LIMITS[length])
    return pd.DataFrame({"n_words": n_words, "word_chars": word_chars.astype(np.int64), "n_symbols": symbols,
                         "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "repeated_line_share": line_share,
                         "repeated_window_share": window_share, "repetitive": repetitive})


def _measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        frames, block, size = [], [], 0
        for text in texts:
            data = (text or "").encode()
            if block and size + len(data) > BLOCK_BYTES:
                frames.append(measure(block))
                block, size = [], 0
            block.append(data)
            size += len(data)
        if block:
            frames.append(measure(block))
        yield pd.concat(frames, ignore_index=True) if frames else measure([])


def repetition(text: Column) -> Column:
    """Struct of word, symbol, line and repetition figures of a text; NULL counts as empty.

    ``n_repeat_words`` counts the words in windows of three words that occur
    twice or more in the text. ``repeated_line_share`` and
    ``repeated_window_share`` are shares of the word characters that repeat
    an earlier line or window (of five to ten words, the largest share), and
    ``repetitive`` says whether a share is above its limit.
    """
    return F.pandas_udf(_measured, RESULT)(text)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition figures and verdict of every row of ``documents``, from its whole text.

    ``base_failed``: under 50 words, or over half of the words in repeated
    three-word windows. ``kept``: neither that nor repetitive. Rows are
    independent: there is no shuffle, and repeated ids give repeated rows.
    """
    documents = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    found = documents.select("doc_id", repetition(F.col("text")).alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"),
                        "repeated_line_share", "repeated_window_share")
