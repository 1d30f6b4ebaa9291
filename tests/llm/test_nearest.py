import numpy as np
import pytest

from marquee.llm import nearest


def by_all_products(ids, vectors, asked, k):
    found = []
    for q in asked:
        ranked = sorted((-int(sum(int(a) * int(b) for a, b in zip(v, vectors[q]))), i) for i, v in zip(ids, vectors) if i != ids[q])
        found += [(ids[q], n, i, -s) for n, (s, i) in enumerate(ranked[:k], 1)]
    return sorted(found)


def clustered(rng, n, width, centres=40):
    return (rng.normal(0, 900, (centres, width))[rng.integers(0, centres, n)] + rng.normal(0, 9, (n, width))).astype(np.int64)


@pytest.mark.parametrize("scale", [1, 1 << 17])
def test_tree_finds_the_best_and_skips_most(scale):
    rng = np.random.default_rng(1)
    vectors, ids = clustered(rng, 4000, 8) * scale, np.arange(4000)
    length = float(np.sqrt((vectors.astype(float) ** 2).sum(1).max()))
    tree = nearest.Tree.build(ids, vectors, length)
    computed = []
    for q in range(0, 4000, 100):
        best, n = tree.search(vectors[q], q, 5)
        scores = vectors @ vectors[q]
        want = [(int(scores[i]), int(i)) for i in np.lexsort((ids, -scores)) if i != q][:5]
        assert best == want and tree.search(vectors[q], q, 5, want[2][0])[0][:3] == want[:3]
        computed.append(n)
    assert np.mean(computed) < 2000


@pytest.mark.parametrize("n, k", [(700, 5), (4, 5), (1, 3)])
def test_equals_all_products(spark, monkeypatch, n, k):
    monkeypatch.setattr(nearest, "TREE_BYTES", 1 << 12)
    rng = np.random.default_rng(n)
    vectors = rng.integers(-3, 4, (n, 3)) / 256
    vectors[n // 3 :: 2] = vectors[0]  # one very common vector
    rows = [(i * 3 - 9, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(5000, None, 0), (5001, [1.0, None, 2.0], 0), (5002, [float("nan")] * 3, 0), (5003, [1.0, float("-inf"), 0.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cell int")
    whole = nearest.whole_vectors(table, "embedding")
    found = nearest.top_products(whole, whole.filter("vec_id % 2 = 0"), k)
    ids = [r[0] for r in rows]
    want = by_all_products(ids, np.floor(vectors * 256), [i for i, one in enumerate(ids) if one % 2 == 0], k)
    assert sorted(map(tuple, found.collect())) == want


def test_short_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [0.5, 3.0]), (3, [])], "vec_id long, embedding array<double>")
    whole = nearest.whole_vectors(table, "embedding")
    assert sorted(map(tuple, nearest.top_products(whole, whole).collect())) == [
        (1, 1, 2, 32768), (1, 2, 3, 0), (2, 1, 1, 32768), (2, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]
    none = whole.filter("vec_id < 0")
    assert nearest.top_products(none, none).collect() == [] and nearest.top_products(whole, none).collect() == []
    blank = nearest.whole_vectors(spark.createDataFrame([(1, []), (2, [])], "vec_id long, embedding array<double>"), "embedding")
    assert sorted(map(tuple, nearest.top_products(blank, blank).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0)]
