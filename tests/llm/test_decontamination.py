"""Benchmark passages in documents: planted and reworded ones, on texts made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from gridcast.llm.decontamination import benchmark_hits, common_subsequence

COMMON = ["the", "of", "and", "to", "in", "is"]


def sentence(rng, n):
    return [rng.choice(COMMON) if rng.random() < 0.4 else "".join(rng.choices("aeioustrlnm", k=6)) for _ in range(n)]


def reworded(rng, words):
    """Up to a tenth of the words replaced, one left out, other case and punctuation."""
    words = [*words]
    for k in rng.sample(range(len(words)), len(words) // 10):
        words[k] = "otherwise"
    del words[rng.randrange(len(words))]
    return [w.upper() if rng.random() < 0.2 else w + rng.choice(["", "", ",", "!"]) for w in words]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    items = [sentence(rng, rng.randint(18, 60)) for _ in range(25)] + [sentence(rng, 200)]
    docs, want = [], set()
    for i in range(300):
        words = sentence(rng, rng.randint(0, 400))
        if i % 3 == 0:
            k = rng.randrange(len(items))
            at = rng.randint(0, len(words))
            words[at:at] = items[k] if i % 2 else reworded(rng, items[k])
            want.add((i, k))
        docs.append((i, " ".join(words), "x", 1.0))
    docs += [(None, None, None, None), (500, "", "", 0.0), (501, "the " * 50_000, "", 0.0)]
    return (spark.createDataFrame(docs, "doc_id long, text string, item_id string, share double"),
            spark.createDataFrame([(k, " ".join(w), 0) for k, w in enumerate(items)] + [(98, None, 0), (99, " ", 0)],
                                  "item_id int, text string, doc_id int"), want)


def test_finds_what_was_planted_and_nothing_else(corpus):
    docs, items, want = corpus
    rows = benchmark_hits(docs.repartition(20), items).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == want
    assert len(rows) == len(want)
    assert all(0.8 <= r.share <= 1 for r in rows)


def test_finds_excerpts_of_long_items(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (128, 95, 150)]
    excerpts = [(0, 24, 104), (1, 31, 95), *((2, a, a + 64) for a in range(0, 87, 3))]
    docs = [(i, " ".join(sentence(rng, rng.randint(0, 99)) + items[k][a:b] + sentence(rng, 50)))
            for i, (k, a, b) in enumerate(excerpts)] + [(i, " ".join(sentence(rng, 200))) for i in range(100, 200)]
    rows = benchmark_hits(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(k, " ".join(w)) for k, w in enumerate(items)], "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(i, k) for i, (k, _, _) in enumerate(excerpts)]


def test_empty_tables(corpus):
    docs, items, _ = corpus
    assert benchmark_hits(docs.limit(0), items).collect() == []
    assert benchmark_hits(docs, items.limit(0)).collect() == []


def test_common_subsequence_matches_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = (rng.integers(0, 4, rng.integers(1, 8)).tolist() for _ in range(2))
        subsequences = lambda x: {c for n in range(len(x) + 1) for c in itertools.combinations(x, n)}
        assert common_subsequence(a, b) == max(map(len, subsequences(a) & subsequences(b)))
