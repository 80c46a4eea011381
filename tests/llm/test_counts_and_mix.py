"""Token counts against the tokenizer library, and the promises of a source mix."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.mixing import mix_sources
from gridcast.llm.token_counts import count_tokens


def test_token_counts_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", "Hello, world's  end\n\n x", "é ß 東京 ²½", "aaaa" * 300, "a<|endoftext|>b", " \t\n", "it's 12345 !!! ok_go", None]
    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    library = Tokenizer.from_file(path)
    assert {r.doc_id: r.n_tokens for r in rows} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, "word " * (1 + i % 7), ("a", "b", "c", None)[min(i % 10, 3)]) for i in range(2000)] + [(None, None, "a"), (5, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] + 7 and targets[s] <= 3 * sizes[s] + 1e-6 for s in targets)
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-3
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_small_sources_come_near_their_targets(spark):
    rng = random.Random(3)
    # Sizes from ten to a thousand words, as in real sources of few documents.
    rows = [(i, "word " * int(10 ** rng.uniform(1, 3)), f"s{i % 12:02}") for i in range(12 * 50)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(found) == 12 and all(abs(r.taken - r.target) <= 0.03 * r.target for r in found)
