"""The quality vote: held-out accuracy and odd rows, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gridcast.llm.quality import TERMS, fit_neighbours, quality_score, term_counts


def made_up(seed, n):
    """Plain sentences (label 1) and shouting, repetition or tables (label 0)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(rng.randint(8, 80))]
        if label := rng.random() < 0.7:
            text = " ".join(words).capitalize() + "."
        else:
            text = rng.choice([lambda: " ".join(w.upper() + "!!" for w in words), lambda: " | ".join(words),
                               lambda: " ".join(w for w in words[:4] for _ in range(9))])()
        rows.append((i, text, int(label), "x"))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")


def test_held_out_accuracy(spark):
    docs = frame(spark, made_up(1, 600))
    labels = docs.filter("doc_id % 3 <> 1").select("doc_id", F.col("quality").alias("label"))
    model = fit_neighbours(docs, labels)
    assert model.vectors.shape[1] == 400
    rows = docs.filter("doc_id % 3 = 1").select("quality", quality_score(docs, model)(F.col("text")).alias("s")).collect()
    assert sum((r.s >= 0.5) == r.quality for r in rows) >= 0.97 * len(rows)


def test_sample_bounds_the_model_and_repeated_labels_are_averaged(spark):
    docs = frame(spark, made_up(2, 50))
    labels = docs.selectExpr("doc_id", "1 label").union(docs.selectExpr("doc_id", "0 label")).union(
        docs.selectExpr("null", "1")).union(docs.selectExpr("doc_id", "null"))
    model = fit_neighbours(docs, labels, sample=20)
    assert model.labels.tolist() == [0.5] * 20


def test_odd_texts_and_no_labels(spark):
    docs = frame(spark, [*made_up(3, 30), (None, None, None, None), (99, "", 1, ""), (99, "a " * 200_000, 1, "")])
    labels = docs.select("doc_id", F.col("quality").alias("label"))
    for model in (fit_neighbours(docs, labels), fit_neighbours(docs, labels.limit(0)), fit_neighbours(docs.limit(0), labels)):
        scores = [r[0] for r in docs.select(quality_score(docs, model)(F.col("text"))).collect()]
        assert len(scores) == 33
        assert all(0 <= s <= 1 for s in scores)
    assert set(scores) == {0.5}


def test_terms_do_not_depend_on_neighbouring_texts():
    texts = ["ab cd", "", "x", "cd cd CD 12", "é!"]
    together = np.concatenate([*term_counts(pa.array(texts))])
    alone = np.concatenate([np.concatenate([*term_counts(pa.array([t]))]) for t in texts])
    assert together.shape == (5, TERMS)
    assert (together == alone).all()
