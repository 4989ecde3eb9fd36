"""A text classifier: naive Bayes ratios of n-grams inside a linear support vector machine.

A text is described by which n-grams it holds: two to four bytes in a row, and
one to four words in a row seen only as new, same as the word before, or
said within the last words.  N-grams are hashed to ``BUCKETS`` features.

Training has two parts.  All labelled texts are counted to get each feature's log
ratio between the classes.  Then a linear model is fitted to a bounded sample
by dual coordinate descent on the hinge loss, with each n-gram weighted by its
ratio.  Margins become probabilities by a logistic curve, fitted to
texts that the model behind their margin did not see.

Nothing but the text is used.  A null text counts as empty.  Without labels, or with one class only,
every text gets the share of label 1 among the labels (a half if there are none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveycat.llm.columns import add_text_columns, map_arrow, text_bytes, text_slices

BUCKETS = 1 << 16
BYTES = (2, 3, 4)
WORDS = (1, 2, 3, 4)
#: A word counts as said lately if it stands among this many words before.
LATELY = 8
#: The most labelled texts the linear model is fitted to, picked by a hash of their id.
SAMPLE = 10_000
#: The largest weight of one text in the dual problem.
MOST_WEIGHT = 1.0
PASSES = 12


def _hashed(keys: np.ndarray, kind: int) -> np.ndarray:
    """Keys of up to 32 bits to features, differently for each kind of n-gram."""
    return ((keys.astype(np.uint64) + np.uint64(kind << 32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16)


def _word_marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word, 1 for a new one, 2 for one just said, 3 for one said lately; and where each text's words start."""
    lists = pc.ascii_split_whitespace(texts)
    words, of = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    codes, of = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)[full].astype(np.int64), of[full]
    marks = np.ones(len(codes), np.uint8)
    for back in range(min(LATELY, len(codes) - 1), 0, -1):
        same = (codes[back:] == codes[:-back]) & (of[back:] == of[:-back])
        marks[back:][same] = 2 if back == 1 else 3
    return marks, np.searchsorted(of, np.arange(len(lists) + 1))


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features that each text has, sorted."""
    raw, ends = text_bytes(texts)
    marks, word_ends = _word_marks(texts)
    has = np.zeros(BUCKETS, bool)
    for k in range(len(texts)):
        has[:] = False
        for data, sizes in ((raw[ends[k]:ends[k + 1]], BYTES), (marks[word_ends[k]:word_ends[k + 1]], WORDS)):
            keys = data.astype(np.uint32)
            for size in range(1, max(sizes) + 1):
                if size > 1:
                    keys = keys[:-1] | data[size - 1:].astype(np.uint32) << np.uint32(8 * (size - 1))
                if size in sizes:
                    has[_hashed(keys, 8 * (sizes is WORDS) + size)] = True
        yield np.flatnonzero(has)


@dataclass(frozen=True)
class TextClassifier:
    """One weight for each feature; ``slope`` and ``shift`` turn a margin into a probability."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, features: Iterator[np.ndarray]) -> np.ndarray:
        scaled = self.weight * self.ratio
        squares = self.ratio ** 2
        return np.array([scaled[f].sum() / np.sqrt(squares[f].sum() + 1) for f in features], float) + self.bias

    def probability(self, features: Iterator[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(features) + self.shift, -500, 500)))


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """How much likelier each feature is in texts of label 1, as a logarithm; ``counts`` is (2, features)."""
    shares = (counts + 1.0) / (counts.sum(axis=1, keepdims=True) + counts.shape[1])
    return np.log(shares[1] / shares[0])


def support_vectors(features: list[np.ndarray], label: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model, by dual coordinate descent.

    Each text has one dual variable between 0 and ``MOST_WEIGHT`` (scaled so that both
    classes weigh the same); a step solves for it exactly while the others stay.
    """
    values = [(ratio[f] / np.sqrt((ratio[f] ** 2).sum() + 1)).astype(np.float32) for f in features]
    sign = np.where(label > 0, 1.0, -1.0)
    most = MOST_WEIGHT * len(label) / (2 * np.maximum(np.where(label > 0, label.sum(), (1 - label).sum()), 1))
    curve = np.array([(v * v).sum() + 1 for v in values])  # the bias is a feature that every text has
    weight, bias, dual = np.zeros(len(ratio)), 0.0, np.zeros(len(label))
    random = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in random.permutation(len(label)):
            slope = sign[i] * (weight[features[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / curve[i], 0.0), most[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weight[features[i]] += step * values[i]
                bias += step
                dual[i] = new
    return weight, bias


def logistic_curve(margins: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make margins the likeliest probabilities, by Newton steps."""
    slope, shift = 1.0, 0.0
    # Targets just inside 0 and 1, so that perfectly parted classes have a finite best slope.
    target = np.where(label > 0, (label.sum() + 1) / (label.sum() + 2), 1 / ((1 - label).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (p - target))
        slope, shift = slope - step[0], shift - step[1]
    return max(slope, 0.0), shift


def fit(features: list[np.ndarray], label: np.ndarray, ratio: np.ndarray) -> TextClassifier:
    """Fit to texts given by their features, with known ratios."""
    if not 0 < label.sum() < len(label):
        share = (label.sum() + 1e-9) / (len(label) + 2e-9)
        chance = float(np.clip(share, 1e-6, 1 - 1e-6))
        return TextClassifier(ratio, np.zeros(len(ratio)), 0.0, 0.0, float(np.log(chance / (1 - chance))))
    margins, half = np.zeros(len(label)), np.zeros(len(label), int)
    for one in (label > 0, label <= 0):  # both halves get both classes
        half[one] = np.arange(one.sum()) % 2
    for part in (0, 1):
        seen, unseen = np.flatnonzero(half != part), np.flatnonzero(half == part)
        weight, bias = support_vectors([features[i] for i in seen], label[seen], ratio)
        margins[unseen] = TextClassifier(ratio, weight, bias, 1, 0).margins(features[i] for i in unseen)
    return TextClassifier(ratio, *support_vectors(features, label, ratio), *logistic_curve(margins, label))


def fit_classifier(docs: DataFrame, labels: DataFrame, label_col: str, sample: int = SAMPLE,
                   id_col: str = "doc_id", text_col: str = "text") -> TextClassifier:
    """Fit to the texts of ``docs`` that have a label in ``labels`` (``id_col``, ``label_col`` of 0 or 1).

    Rows without an id or label are ignored; an id labelled twice has the smaller label.
    Feature ratios come from all labelled texts, the linear model from ``sample`` of them.
    """
    known = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label")))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for part in text_slices(batches, "text"):
            for features, label in zip(text_features(pc.fill_null(part["text"], "").cast(pa.string())), part["label"].to_pylist(), strict=True):
                counts[label, features] += 1
        label, feature = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(label, pa.int32()), pa.array(feature, pa.int32()), pa.array(counts[label, feature])],
                                         names=["label", "feature", "texts"])

    # Labels grow with the documents, so they are never broadcast.  Every task counts its own
    # texts first; the sums are two rows a feature at most.
    sums = (map_arrow(texts.join(known.hint("merge"), "id").select("text", "label"), counted, "label int, feature int, texts long")
            .groupBy("label", "feature").agg(F.sum("texts").alias("texts")).toPandas())
    counts = np.zeros((2, BUCKETS))
    counts[sums["label"], sums["feature"]] = sums["texts"]

    def listed(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([f.astype("<u2").tobytes() for f in text_features(texts)], pa.binary())]

    chosen = known.orderBy(F.xxhash64("id"), "id").limit(sample)
    rows = (add_text_columns(texts.join(F.broadcast(chosen), "id"), "text", "features binary", listed)
            .select("id", "features", "label").limit(sample).toPandas().sort_values(["id", "features"]))
    return fit([np.frombuffer(f, "<u2") for f in rows["features"]], rows["label"].to_numpy(float), log_ratios(counts))


def score_texts(docs: DataFrame, classifier: TextClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1; a column with this name is replaced."""
    return add_text_columns(docs, text_col, "score double",
                            lambda texts: [pa.array(classifier.probability(text_features(texts)), pa.float64())])
