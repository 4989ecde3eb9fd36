"""The n-gram classifier: held-out accuracy, features, and odd inputs."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from surveycat.llm import ngram_classifier as nc


def test_features_do_not_depend_on_other_texts():
    texts = ["", "a", "the the the end", "Ünï 😀 the", " \n", "the the the end"]
    together = list(nc.text_features(pa.array(texts)))
    for text, features in zip(texts, together, strict=True):
        assert features.tolist() == next(nc.text_features(pa.array([text]))).tolist()
    assert together[2].tolist() == together[5].tolist() and len(together[0]) == 0


def test_linear_model_parts_the_classes():
    rng = np.random.default_rng(1)
    features = [np.unique(np.concatenate([rng.integers(0, 50, 5), [60 + (i % 2)]])) for i in range(200)]
    label = np.arange(200) % 2.0
    model = nc.fit(features, label, nc.log_ratios(np.array([np.bincount(np.concatenate(features[k::2]), minlength=64) for k in (0, 1)])))
    assert ((model.probability(features) > 0.5) == (label == 1)).all()


def test_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(os.path.join(sf01, f"{n}.parquet")) for n in ("documents", "labels"))
    scored = nc.score_texts(docs, nc.fit_classifier(docs, labels.filter("doc_id % 2 = 0"), "quality"))
    rows = scored.join(labels.filter("doc_id % 2 = 1").select("doc_id", "quality"), "doc_id").select("score", "quality").collect()
    right = [(r["score"] >= 0.3) == (r["quality"] == 1) for r in rows]
    assert len(rows) > 100 and sum(right) >= 0.95 * len(right)


@pytest.mark.parametrize("known, share", [([], 0.5), ([(1, 1), (2, 1), (None, 0), (3, None)], 1), ([(1, 0), (1, 1)], 0)])
def test_one_class_or_none(spark, known, share):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, None, "y"), (None, "", None), (2, "a b", "x")], "doc_id long, text string, score string")
    model = nc.fit_classifier(docs, spark.createDataFrame(known, "doc_id long, quality int"), "quality")
    scores = [r["score"] for r in nc.score_texts(docs, model).collect()]
    assert scores == pytest.approx([share] * 4, abs=0.01)
    assert nc.score_texts(docs.limit(0), model).count() == 0
