import hashlib

import pytest
from pyspark.sql import functions as F

from marquee.llm import manifest

SCHEMA = "doc_id long, source string, text string, place int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(rows, now):
    """Root, siblings and folded root of every row, by plain lists."""
    proofs = {r[0]: [] for r in rows}

    def tree(nodes):
        while len(nodes) > 1:
            runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
            for run in runs:
                for i, (_, ids) in enumerate(run):
                    for one in ids:
                        proofs[one].append(([h for h, _ in run[:i]], [h for h, _ in run[i + 1 :]]))
            nodes = [(digest(*(h for h, _ in run)), [one for _, ids in run for one in ids]) for run in runs]
        return nodes[0]

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [tree([(leaf(r), [r[0]]) for r in sorted(r for r in rows if r[1] == s)]) for s in sources]
    group_root = {one: h for h, ids in groups for one in ids}
    root, found = tree(groups)[0], {}
    for row in rows:
        folded = leaf(now[row[0]]) if row[0] in now else ""
        for before, after in proofs[row[0]]:
            folded = digest(*before, folded, *after)
        siblings = [h for sides in proofs[row[0]] for side in sides for h in side]
        found[row[0]] = (leaf(row), group_root[row[0]], root, digest(*siblings), folded, folded == root)
    return found


def checked(spark, rows, now):
    hashed = spark.createDataFrame(now, SCHEMA).select(
        F.col("doc_id").alias("id"), manifest.row_hash([F.col("doc_id"), F.col("source"), F.col("text")]).alias("leaf"))
    built = manifest.build(spark.createDataFrame(rows, SCHEMA), "source", "doc_id", ["doc_id", "source", "text"])
    return manifest.verify(built, hashed).collect()


@pytest.mark.parametrize("sources", [
    ["web"], ["web"] * 17, ["web"] * 300 + ["books"], [None, "é", "z", "Z"] * 9, [f"s{i}" for i in range(40)] + ["s1"] * 260,
])
def test_folds_like_plain_lists(spark, sources):
    rows = [(i * 7 - 50, s, None if i % 11 == 0 else f"Téxt {i}", i) for i, s in enumerate(sources)]
    now = [(i, s, t and t.lower() if i % 5 == 0 else t, p) for i, s, t, p in rows if i != 20]
    assert {r[0]: tuple(r)[1:] for r in checked(spark, rows, now)} == climb(rows, {r[0]: r for r in now})


def test_shared_and_missing_ids(spark):
    rows = [(None, "a", "x", 0), (None, "a", "y", 0), (3, None, None, None), (3, None, None, None), (4, "b", "", 1)]
    same = checked(spark, rows, rows)
    assert len(same) == 5 and all(r["verified"] for r in same)
    changed = checked(spark, rows, [(None, "a", "x", 0), (None, "a", "z", 0), *rows[2:4], (4, "b", None, 1)])
    assert sorted((r["id"] is None, r["verified"]) for r in changed)[:3] == [(False, False), (False, True), (False, True)]
    assert not all(r["verified"] for r in changed if r["id"] is None)


def test_empty_table(spark):
    assert checked(spark, [], []) == []


def test_values_cannot_move_between_columns(spark):
    pairs = spark.createDataFrame([("a", "b1:c"), ("a1:b", "c"), (None, "-"), ("-", None)], "x string, y string")
    assert pairs.select(manifest.row_hash([F.col("x"), F.col("y")]).alias("h")).distinct().count() == 4
