"""Quality rules for documents: fixed limits, then boosted trees over text statistics.

Words are runs of characters other than ASCII white space.  A document fails
the fixed rules with fewer than ``LEAST_WORDS`` words, or when more than
``MOST_REPEATED`` percent of its words lie in ``WINDOW``-word windows that
occur twice or more in it.  The others are judged by trees fitted to labelled
documents; the trees may only see quality fall as symbols, capitals or
repetition rise.

A null or empty text has no words, and so fails.  Documents are judged one by
one: the work is a single pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycat.llm.boosting import Trees, fit
from surveycat.llm.columns import add_text_columns, text_bytes

LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Statistics the trees see, and how quality may change as each one rises.
FEATURES = {"log_words": 0, "word_length": 0, "symbols": -1, "upper": -1, "marks": -1, "digits": 0, "stops": 0,
            "repeated": -1, "duplicate_lines": -1, "distinct": 0, "line_words": 0}
#: The most labelled documents the trees are fitted to.
SAMPLE = 20_000
#: Documents whose probability of good quality is below this are dropped.
LEAST_CHANCE = 0.5


def text_statistics(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of ``COUNTS`` and the matrix of ``FEATURES`` for each text."""
    n = len(texts)
    raw, ends = text_bytes(texts)

    def count(table: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(table[raw], dtype=np.int64)])
        return running[ends[1:]] - running[ends[:-1]]

    def bytes_in(members: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(members)] = True
        return table

    starts = np.ones(256, bool)
    starts[0x80:0xC0] = False
    chars, spaces = count(starts), count(bytes_in(b" \t\n\x0b\x0c\r"))
    words, doc = _parts(pc.ascii_split_whitespace(texts))
    words, doc = words.filter(pa.array(full := pc.binary_length(words).to_numpy(zero_copy_only=False) > 0)), doc[full]
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n_words = np.bincount(doc, minlength=n)

    lines, of = _parts(pc.split_pattern(texts, "\n"))
    filled = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy(zero_copy_only=False) > 0
    line_codes = lines.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    n_lines = np.bincount(of[filled], minlength=n)
    duplicates = n_lines - np.bincount(_distinct(of[filled], line_codes[filled]), minlength=n)

    counts = {"n_words": n_words, "word_chars": chars - spaces, "n_symbols": count(bytes_in(SYMBOLS)),
              "n_dup_lines": duplicates, "n_repeat_words": _repeated_words(codes, doc, n)}
    per_word, per_char, per_line = np.maximum(n_words, 1), np.maximum(counts["word_chars"], 1), np.maximum(n_lines, 1)
    features = np.stack([
        np.log1p(n_words), counts["word_chars"] / per_word, counts["n_symbols"] / per_char,
        count(bytes_in(bytes(range(65, 91)))) / per_char, count(bytes_in(b"!?")) / per_char,
        count(bytes_in(b"0123456789")) / per_char, count(bytes_in(b".,;:")) / per_word,
        counts["n_repeat_words"] / per_word, duplicates / per_line,
        np.bincount(_distinct(doc, codes), minlength=n) / per_word, n_words / per_line], axis=1)
    return counts, features


def _parts(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The items of all lists, and for each the row of its list."""
    return lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))


def _distinct(doc: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The document of each distinct (document, code)."""
    base = int(codes.max(initial=0)) + 1
    return pd.unique(doc * base + codes) // base


def _repeated_words(codes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Words per document that lie in a window found twice or more in it.

    Windows of 1, 2, 4 and 8 words are numbered in turn, each from two of the
    size before, so equal numbers mean equal windows.
    """
    width = 1
    while width < WINDOW and len(codes) > width:
        left, right = codes[:-width], codes[width:]
        codes = pd.factorize(left * (int(codes.max()) + 1) + right)[0]
        width *= 2
    if width < WINDOW:
        return np.zeros(n, np.int64)
    inside = np.flatnonzero(doc[:len(codes)] == doc[WINDOW - 1:])
    window = pd.factorize(doc[inside] * (int(codes.max(initial=0)) + 1) + codes[inside])[0]
    again = inside[np.bincount(window)[window] > 1] if len(window) else inside
    change = np.zeros(len(doc) + 1, np.int64)
    change[again] += 1
    change[again + WINDOW] -= 1
    return np.bincount(doc[np.cumsum(change[:-1]) > 0], minlength=n)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                id_col: str = "doc_id", text_col: str = "text") -> Trees:
    """Fit the trees to at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has the id and ``quality`` (0 or 1); rows without either are ignored.
    """
    known = (labels.filter(F.col("quality").isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.min("quality").alias("_quality"))
             .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    texts = docs.join(F.broadcast(known), F.col(id_col) == F.col("_id")).select(F.col(text_col).alias("text"), "_quality")

    def features(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(list(text_statistics(texts)[1]), pa.list_(pa.float64()))]

    got = add_text_columns(texts, "text", "features array<double>", features).select("features", "_quality").toPandas()
    rows = np.array(got["features"].tolist(), float).reshape(len(got), len(FEATURES))
    order = np.lexsort(rows.T)
    return fit(rows[order], got["_quality"].to_numpy(float)[order], np.array(list(FEATURES.values())))


def judge(docs: DataFrame, trees: Trees, text_col: str = "text", least: float = LEAST_CHANCE) -> DataFrame:
    """``docs`` with the counts, ``quality`` (probability), ``base_failed`` and ``kept``.

    Columns of ``docs`` with these names are replaced.
    """
    def columns(texts: pa.Array) -> list[pa.Array]:
        counts, features = text_statistics(texts)
        chance = trees.probability(features)
        failed = (counts["n_words"] < LEAST_WORDS) | (100 * counts["n_repeat_words"] > MOST_REPEATED * counts["n_words"])
        return [*(pa.array(c, pa.int64()) for c in counts.values()), pa.array(chance), pa.array(failed),
                pa.array(~failed & (chance >= least))]

    return add_text_columns(docs, text_col, f"{COUNTS}, quality double, base_failed boolean, kept boolean", columns)


def keep_good(docs: DataFrame, trees: Trees, text_col: str = "text", least: float = LEAST_CHANCE) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged."""
    whole = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), F.col(text_col).alias("text"))
    return judge(whole, trees, "text", least).filter("kept").select("doc.*")
