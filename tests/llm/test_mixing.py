import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.llm import mixing


def test_targets_share_everything_by_weight_below_the_limits():
    assert mixing.targets([100, 100, 100], [1, 1, 2]) == [75, 75, 150]
    assert mixing.targets([10, 1000, 1000], [100, 1, 1]) == [30, 990, 990]
    assert mixing.targets([0, 5], [1, 1]) == [0, 5]
    assert mixing.targets([0, 0], [1, 2]) == [0, 0]
    assert mixing.targets([], []) == []


def test_the_fit_is_exact_where_a_subset_is():
    rng = random.Random(4)
    for _ in range(60):
        lengths = np.array(sorted(rng.sample(range(0, 60), rng.randint(1, 8))))
        counts = np.array([rng.randint(1, 9) for _ in lengths])
        budget = rng.randint(0, int((lengths * counts).sum()) + 3)
        chosen = mixing.fit_budget(lengths, counts, budget)
        assert (chosen >= 0).all() and (chosen <= counts).all()
        left = counts - mixing.fit_budget(lengths, counts, budget)
        assert (left >= 0).all()
        taken = int((lengths * chosen).sum())
        assert taken <= budget
        if (lengths == 1).any() and counts[lengths == 1] > 60:
            assert taken == budget
    assert (mixing.fit_budget(np.array([3, 5]), np.array([1000, 1000]), 4001) * [3, 5]).sum() == 4001


def test_sources_come_near_their_targets(documents):
    rows = mixing.mixed(documents).collect()
    words = {r.doc_id: len((r.text or "").encode().split()) for r in documents.collect()}
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in documents.collect())
    sizes, taken, target, longest = Counter(), Counter(), {}, defaultdict(int)
    for r in rows:
        assert r["size"] == words[r.doc_id] and 0 <= r.taken <= 3 * r["size"]
        assert r.taken == 0 or r.taken % r["size"] == 0
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        longest[r.source] = max(longest[r.source], r["size"])
    names = ["B", "a", "b", "é", None]
    assert sorted(target, key=lambda s: (s is None, s)) == names
    expected = mixing.targets([sizes[n] for n in names], [1, 2, 3, 1, 2])
    assert [target[n] for n in names] == pytest.approx(expected)
    assert all(abs(taken[n] - target[n]) <= longest[n] for n in names)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed(documents).collect()))


def test_the_mixture_repeats_rows_as_planned(documents):
    once = documents.dropDuplicates(["doc_id"])
    plan = {r.doc_id: r.taken // r["size"] for r in mixing.mixed(once).collect() if r.taken}
    mixture = mixing.mixture(once)
    assert mixture.columns == documents.columns
    assert Counter(r.doc_id for r in mixture.collect()) == Counter(plan)


def test_no_rows(no_documents):
    assert mixing.mixed(no_documents).count() == 0
