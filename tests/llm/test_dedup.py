"""Deduplication operators against brute-force versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from gridcast.llm import substring_dedup
from gridcast.llm.exact_dedup import exact_duplicates
from gridcast.llm.exchange import sliced
from gridcast.llm.near_dedup import near_duplicates
from gridcast.llm.passage_dedup import remove_repeated_passages
from gridcast.llm.substring_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, word string, key long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, texts, ids=None):
    """Documents with further columns whose names the operators may use themselves."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts, strict=True)], SCHEMA)


def invented_texts(seed, n=60, words=40, letters="abcdefgh", gaps=(" ", " ", "\n", "\t ", "  ")):
    """Random words with copied passages, whole copies, repeated words, odd characters and empty texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices([*letters, "é", "ß"], k=rng.randint(1, 3)))
    passages = [[word() for _ in range(rng.randint(5, 30))] for _ in range(5)]
    texts = [None, "", " \n ", "a", "a b", "same " * 50]
    while len(texts) < n:
        own = [word() for _ in range(rng.randint(0, words))]
        if rng.random() < 0.6:
            at = rng.randint(0, len(own))
            own[at:at] = rng.choice(passages)
        texts.append("".join(w + rng.choice(gaps) for w in own) if rng.random() < 0.8 else rng.choice(texts))
    return texts


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_duplicates_matches_brute_force(spark, keep):
    texts = invented_texts(1) + ["hot"] * 100
    rows = exact_duplicates(table(spark, texts), keep=keep).collect()
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    best = {"largest": max, "smallest": min}[keep]
    want = {i: (best(g), len(g), best(g) == i, sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want
    assert len(rows) == len(texts)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_duplicates_joins_groups_that_span_sorted_batches(spark, keep):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        ids = [None, *range(40), 7, 7]
        rows = exact_duplicates(table(spark, ["many"] * len(ids) + ["two", "two", "one"], [*ids, 50, 51, 52]), keep=keep).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    many = [r for r in rows if r["doc_id"] is None or r["doc_id"] < 50]
    stays = 39 if keep == "largest" else 0
    assert {(r["keep_id"], r["group_size"]) for r in many} == {(stays, 43)}
    assert [r["doc_id"] for r in many if r["kept"]] == [stays]
    assert sorted(r["doc_id"] for r in rows if r["kept"] and r not in many) == ([51, 52] if keep == "largest" else [50, 52])


def test_exact_duplicates_keeps_one_of_repeated_rows(spark):
    rows = exact_duplicates(table(spark, ["t", "t", "t", "u"], [3, 3, 1, None])).collect()
    assert sorted((r.doc_id or -1, r.group_size, r.kept) for r in rows) == [
        (-1, 1, True), (1, 3, False), (3, 3, False), (3, 3, True)]


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def components(sets, percent):
    best = dict.fromkeys(sets)
    best.update({i: i for i in sets})
    changed = True
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(best[i], best[j])
            if (best[i], best[j]) != (low, low):
                best[i] = best[j] = low
                changed = True
    return best


def near_copies(seed):
    """Families of texts whose members differ by a few words each, so links form chains."""
    rng = random.Random(seed)
    texts = [None, "", "one", "One", "one two", "ONE TWO", "two one"]
    for _ in range(8):
        own = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(4, 90))]
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(own))
            own = [*own]
            own[rng.randrange(len(own))] = f"N{rng.randint(0, 999)}"
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "percent", "seed"), [(3, 85, 1), (5, 80, 2), (3, 85, 3)])
def test_near_duplicates_matches_brute_force(spark, size, percent, seed):
    texts = near_copies(seed)
    rows = near_duplicates(table(spark, texts), size, percent).collect()
    sets = {i: shingles(t, size) for i, t in enumerate(texts)}
    best = components(sets, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), best[i], best[i] == i) for i in sets}


@pytest.mark.parametrize("window", [7, 13])
def test_repeated_passages_match_brute_force(spark, window):
    texts = invented_texts(window, words=60)
    docs = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, words in enumerate(docs):
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), i)
    want = {}
    for i, words in enumerate(docs):
        gone = {k + j for k in range(len(words) - window + 1) for j in range(window)
                if first[tuple(words[k:k + window])] < i}
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    rows = remove_repeated_passages(table(spark, texts), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == want
    assert any(removed for _, removed, _ in want.values())


@pytest.mark.parametrize(("length", "seed", "gram_bytes"), [
    (20, 5, substring_dedup.GRAM_BYTES), (31, 6, substring_dedup.GRAM_BYTES), (20, 5, 200), (31, 6, 0)])
def test_repeated_strings_match_brute_force(spark, length, seed, gram_bytes):
    texts = [t and t[:300] for t in invented_texts(seed)] + ["qrs " * 40, "uv" * 11 + "w", "the " * 30 + "x " * 30, "z the " + "the " * 20 + "end"]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    want = {}
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if count[d[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        want[i] = (len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g))
    slices = sliced(table(spark, texts), 2000)
    for parts in (None, slices):
        rows = remove_repeated_strings(table(spark, texts), length, parts, gram_bytes).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == want
    assert slices.count > 1
    assert any(removed for _, removed, _, _ in want.values())


def test_texts_around_a_widespread_passage_are_spread_over_buckets():
    letters = np.random.default_rng(4).integers(97, 123, (8000, 1300), dtype=np.uint8)
    letters[:, 400:850] = letters[0, 400:850]
    texts = pa.table({"slice": pa.array([0] * len(letters)), "doc_id": pa.array(range(len(letters))),
                      "text": pa.array([row.tobytes().decode() for row in letters])})
    grams = substring_dedup._send_grams(texts, 400, 16)
    shared = substring_dedup._shared_grams((pa.scalar(0),), grams, substring_dedup.GRAM_BYTES)
    sent = substring_dedup._send_contexts(texts, shared, 400, 16)
    sizes = Counter()
    for bucket, context in zip(sent.column("bucket").to_pylist(), sent.column("context").to_pylist(), strict=True):
        sizes[bucket] += len(context)
    assert max(sizes.values()) < sum(sizes.values()) / 8


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_passages, remove_repeated_strings])
def test_no_rows_give_no_rows(spark, operator):
    assert operator(table(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [exact_duplicates, near_duplicates, remove_repeated_passages, remove_repeated_strings])
def test_null_ids_and_repeated_rows_are_all_returned(spark, operator):
    assert operator(table(spark, ["a b c", "a b c", None, "d"], [None, 2, 2, None])).count() == 4


def test_near_duplicates_gathers_no_table_in_the_driver(spark):
    plan = near_duplicates(table(spark, invented_texts(3)))._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
