"""Each run is compared with the champion that it met, and the model in use with the last one."""

import datetime as dt

from marquee.operators import runlog

RUNS = "run_id string, start_time timestamp, run_type string, status string, feature_version string, test_f2 double"
FEATURES = "run_id string, feature string, mean_abs double, mean_hit double, mean_non_hit double"


def runs(spark, scores, version="v1"):
    return spark.createDataFrame(
        [(r, dt.datetime(2025, 1, i + 1), "test_evaluation", "FINISHED", version, f2) for i, (r, f2) in enumerate(scores)], RUNS)


def test_changes_against_the_champion_of_the_time(spark):
    log = runs(spark, [("r1", 0.5), ("r2", 0.4), ("r3", 0.6), ("r4", 0.7), ("r5", 0.1)])
    lists = {"r1": "ab", "r2": "bc", "r3": "b", "r5": "b"}  # r4 logged no list
    rows = [(r, f, None if r == "r2" and f == "c" else ord(f) / 1000, 0.1, 0.2) for r, fs in lists.items() for f in fs]
    table = spark.createDataFrame([*rows, rows[0]], FEATURES)
    current = spark.createDataFrame([("vote_count", 0.3, 1.0, 2.0), ("b", 0.3, 1.0, 2.0)], FEATURES.split(", ", 1)[1])
    found = {(r.run_id, r.feature): r for r in runlog.feature_set_audit(log, table, current).collect()}
    change = {k: (r.champion_id, r.change) for k, r in found.items()}
    assert change == {
        ("r1", "a"): (None, "unknown"), ("r1", "b"): (None, "unknown"),
        ("r2", "a"): ("r1", "removed"), ("r2", "b"): ("r1", "kept"), ("r2", "c"): ("r1", "added"),
        ("r3", "a"): ("r1", "removed"), ("r3", "b"): ("r1", "kept"), ("r5", "b"): ("r4", "unknown"),
        ("current", "b"): ("r4", "unknown"), ("current", "vote_count"): ("r4", "unknown"),
    }
    assert [found[k].attribution_rank for k in (("r1", "b"), ("r1", "a"), ("r2", "c"), ("r2", "a"))] == [1, 2, None, None]
    assert [k for k, r in found.items() if r.post_release] == [("current", "vote_count")]
    assert found["current", "b"].attribution_rank == 1


def test_runs_without_a_feature_version_stay_in_the_history(spark):
    history = runlog.champion_history(runs(spark, [("r1", 0.5), ("r2", 0.6)], version=None)).orderBy("run_id").collect()
    assert [(r.run_id, r.decision) for r in history] == [("r1", "promoted"), ("r2", "promoted")]
