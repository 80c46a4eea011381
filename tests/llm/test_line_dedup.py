"""Line deduplication against a brute-force version on texts made up for the test."""

from __future__ import annotations

import random

import pytest

from gridcast.llm import jobs
from gridcast.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id long, text string, line string, a int, rank int"


def documents(seed, n):
    """Random lines over a small alphabet with copied runs, blank lines and whole copies."""
    rng = random.Random(seed)
    line = lambda: rng.choice(["", "x", "yy", "zzz", *("".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(6))])
    runs = [[line() for _ in range(rng.randint(1, 12))] for _ in range(6)]
    texts = [None, "", "\n\n\n", "x\nx\nx\nx\nx\nx\nx"]
    while len(texts) < n:
        parts = [[line() for _ in range(rng.randint(0, 5))], rng.choice(runs), [line() for _ in range(rng.randint(0, 5))]]
        texts.append("\n".join(sum(parts, [])) if rng.random() < 0.9 else rng.choice(texts))
    return texts


def by_brute_force(texts, least):
    docs = [(t or "").split("\n") for t in texts]
    first, want = {}, []
    for d, lines in enumerate(docs):
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                first.setdefault(tuple(lines[i:j]), (d, i))
    for d, lines in enumerate(docs):
        gone = {k for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)
                if sum(map(len, lines[i:j])) >= least and first[tuple(lines[i:j])] < (d, i) for k in range(i, j)}
        want.append((len(lines), len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone)))
    return want


@pytest.mark.parametrize(("least", "seed"), [(1, 1), (6, 2), (14, 3)])
def test_matches_brute_force(spark, least, seed):
    texts = documents(seed, 50)
    want = by_brute_force(texts, least)
    rows = remove_repeated_lines(spark.createDataFrame([(i, t, "x", 1, 1) for i, t in enumerate(texts)], SCHEMA), least).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in rows} == dict(enumerate(want))
    assert all(r.n_removed == sum(b - a + 1 for a, b in r.runs) for r in rows)
    assert 0 < sum(n for _, n, _ in want)


def test_odd_rows(spark):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert remove_repeated_lines(frame([])).collect() == []
    long = "a line that is long enough to count"
    rows = remove_repeated_lines(frame([(None, long), (5, long), (5, long), (7, long + "\nend"), (7, None)])).collect()
    assert sorted((r.doc_id or 99, r.text) for r in rows) == [(5, long), (5, long), (7, ""), (7, "end"), (99, "")]


def test_named_query_removes_short_lines(spark, tmp_path):
    texts = ["one\nAll rights reserved.\n", "two\nAll rights reserved.\nend", "x\n\ny", "z\nx"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id: r.text for r in jobs.line_dedup(spark, str(tmp_path)).collect()} == {
        0: texts[0], 1: "two\nend", 2: texts[2], 3: "z"}
