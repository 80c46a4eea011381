"""The filter audit against a loop over orders and rows, on small texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from gridcast.llm.filter_audit import filter_interactions, text_filters


def brute_force(rows, labels):
    """Rows are (doc_id, source, text); labels map an id to (quality, toxic)."""
    fails, ids_of = [], {}
    for i, _, text in rows:
        ids_of.setdefault(text or "", []).append(i)
    for i, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = any(k is not None and i is not None and k < i for k in ids_of[text])
        fails.append({name for name, failed in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)), smaller), strict=True) if failed})
    out = []
    for part in {source or "" for _, source, _ in rows}:
        here = [(f, *labels.get(i, (0, 0))) for f, (i, source, _) in zip(fails, rows, strict=True) if (source or "") == part]
        removed_by, found = Counter(), []
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                removed_by[name] += len(removed)
                found.append((part, "".join(order), step, len(left), len(removed), sum(name in r[0] for r in here) - len(removed),
                              sum(r[0] == {name} for r in here), sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed), name))
        out += [(*row[:-1], removed_by[row[-1]]) for row in found]
    return sorted(out)


def audit(spark, rows, labels):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, source string, text string, good string, id int")
    marks = spark.createDataFrame([(i, q, t, "") for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int, text string")
    return sorted(map(tuple, filter_interactions(*text_filters(docs, marks)).collect()))


def test_audit_equals_brute_force(spark):
    rng = random.Random(4)
    words = ["one", "Two", "THREE", "four|", "fünf", "six", *map(str, range(40))]
    texts = [rng.choice([" ", "\n", "\t "]).join(rng.choices(words[rng.choice([0, 4]):], k=rng.choice([3, 49, 50, 60]))) for _ in range(60)]
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([*texts, None, ""])) for i in range(150)]
    rows += [(None, "a", texts[0]), (3, "b", texts[0]), rows[7], (900, "only clean", " ".join(map(str, range(60)))),
             (901, "b", "long words " * 20_000)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    assert audit(spark, rows, labels) == brute_force(rows, labels)


def test_no_documents_give_no_rows(spark):
    assert audit(spark, [], {}) == []
