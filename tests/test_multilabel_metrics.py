"""Sample-averaged multi-label metrics equal a plain-Python computation over sets."""

import pytest

from marquee.operators import metrics


def brute(rows):
    p = r = f = e = 0.0
    for _, t, q in rows:
        t, q = set(t or []), set(q or [])
        both = len(t & q)
        p += both / len(q) if q else 0.0
        r += both / len(t) if t else 0.0
        f += 2 * both / (len(t) + len(q)) if t or q else 0.0
        e += float(t == q)
    n = len(rows)
    return p / n, r / n, f / n, e / n


def test_matches_brute_force(spark):
    # made-up label sets for the test, with repeats, empty and missing lists
    rows = [(1, ["a", "b"], ["a"]), (2, ["a"], ["a", "a", "c"]), (3, [], []), (4, None, ["b"]),
            (5, ["c", "b"], ["b", "c"]), (6, ["a", "b", "c"], None)]
    df = spark.createDataFrame(rows, "id int, t array<string>, p array<string>")
    got = metrics.multilabel_metrics(df, "t", "p").first()
    want = brute(rows)
    assert got["n"] == 6
    assert (got["precision"], got["recall"], got["f1"], got["exact_match"]) == pytest.approx(want)
