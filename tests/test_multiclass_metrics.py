"""Multi-class metrics equal a brute-force computation: arg-max counts and pairwise one-vs-rest areas."""

import random

import pytest

from marquee.operators import metrics

CLASSES = ["a", "b", "c"]


def brute(rows):
    n = len(rows)
    preds = []
    for _, y, probs in rows:
        top = max(probs)
        preds.append(CLASSES[probs.index(top)])
    prec, rec, f1 = [], [], []
    for c in CLASSES:
        tp = sum(1 for (_, y, _), p in zip(rows, preds) if y == c and p == c)
        fp = sum(1 for (_, y, _), p in zip(rows, preds) if y != c and p == c)
        fn = sum(1 for (_, y, _), p in zip(rows, preds) if y == c and p != c)
        prec.append(tp / (tp + fp) if tp + fp else 0.0)
        rec.append(tp / (tp + fn) if tp + fn else 0.0)
        f1.append(2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0)
    num = den = 0.0
    for i, c in enumerate(CLASSES):
        pos = [r[2][i] for r in rows if r[1] == c]
        neg = [r[2][i] for r in rows if r[1] != c]
        if not pos or not neg:
            continue
        auc = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg) / (len(pos) * len(neg))
        num += auc * len(pos)
        den += len(pos)
    acc = sum(1 for (_, y, _), p in zip(rows, preds) if y == p) / n
    return sum(prec) / 3, sum(rec) / 3, sum(f1) / 3, acc, (num / den if den else None)


def test_matches_brute_force(spark):
    rng = random.Random(3)
    # made-up scored rows: rounded probabilities give ties; group 'g2' has no class 'c' rows
    data = []
    for i in range(120):
        g = "g1" if i < 80 else "g2"
        y = rng.choice(CLASSES if g == "g1" else CLASSES[:2])
        w = [rng.random() + (1.0 if c == y and rng.random() < 0.6 else 0.0) for c in CLASSES]
        probs = [round(v / sum(w), 1) for v in w]
        data.append((g, y, probs))
    df = spark.createDataFrame([(g, y, *p) for g, y, p in data], "g string, y string, pa double, pb double, pc double")
    got = {r["g"]: r for r in metrics.multiclass_metrics(df, "y", CLASSES, ["pa", "pb", "pc"], ["g"]).collect()}
    for g in ("g1", "g2"):
        want = brute([r for r in data if r[0] == g])
        row = got[g]
        assert row["macro_precision"] == pytest.approx(want[0])
        assert row["macro_recall"] == pytest.approx(want[1])
        assert row["macro_f1"] == pytest.approx(want[2])
        assert row["accuracy"] == pytest.approx(want[3])
        assert row["weighted_roc_auc"] == pytest.approx(want[4])
