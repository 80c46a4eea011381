"""Links between members of one group: none is lost, and pairs grow in step with the members. Sets are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridcast.llm import near_dedup


def linked(a, b, percent=80):
    return 100 * len(a & b) >= percent * len(a | b)


def compare(spark, monkeypatch, sets, few=near_dedup.FEW):
    """Links found across components for one group with every set a component of its own, and the pairs compared."""
    head, pairs = min(sets), []
    members = spark.createDataFrame([(7, i, i, head) for i in sets], "key long, doc_id long, component long, head long")
    stored = spark.createDataFrame([(i, np.array(sorted(s), np.int64).tobytes()) for i, s in sets.items()], "doc_id long, shingles binary")
    verified = near_dedup._verified
    monkeypatch.setattr(near_dedup, "FEW", few)
    monkeypatch.setattr(near_dedup, "_verified", lambda p, *rest: pairs.append(p.count()) or verified(p, *rest))
    found = near_dedup._links_across(members, stored, 80).collect()
    monkeypatch.undo()
    return [(r.a, r.b) for r in found], pairs[0]


def groups(ids, links):
    """Smallest id that each id is linked to."""
    least = {i: i for i in ids}
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


@pytest.mark.parametrize(("seed", "few"), [(0, 256), (1, 16), (2, 4)])
def test_no_link_is_lost(spark, monkeypatch, seed, few):
    """Members of a template with common variants, near the threshold on both sides."""
    rng, sets = random.Random(seed), {}
    for i in range(150):
        base = set(range(60)) - set(rng.sample(range(60), rng.randint(0, 4)))
        base |= {100 * k + rng.randint(0, 2) for k in range(1, 6)}
        sets[i] = base | {rng.randint(10_000, 10_000 + rng.choice([20, 10**9])) for _ in range(rng.randint(0, 9))}
    found, _ = compare(spark, monkeypatch, sets, few)
    links = [(a, b) for a in sets for b in sets if 0 < a < b and linked(sets[a], sets[b])]
    assert all(linked(sets[a], sets[b]) for a, b in found)
    others = [i for i in sets if i]
    assert groups(others, found) == groups(others, links)
    assert len(set(groups(others, links).values())) > 3


def test_pairs_grow_in_step_with_a_template_below_the_threshold(spark, monkeypatch):
    """All members lack what only the head has, and each has words of its own that keep it from being linked."""
    rng, counts = random.Random(1), []
    for n in (100, 800):
        sets = {i: set(range(88)) | {10**6 * (i + 1) + k for k in range(rng.choice([11, 12, 13]))} for i in range(n)}
        found, pairs = compare(spark, monkeypatch, sets)
        counts.append(pairs)
        assert groups([i for i in sets if i], found) == groups([i for i in sets if i], [
            (a, b) for a in sets for b in sets if 0 < a < b and linked(sets[a], sets[b])])
    assert counts[1] <= 8 * counts[0] + 800
