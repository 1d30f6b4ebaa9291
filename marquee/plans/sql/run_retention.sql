-- Keep reason of each run: champion, leaky test, best tuning per model, newest baseline per model, else remove.
WITH t AS (
    SELECT run_id, start_time, feature_version, test_f2 FROM runs
    WHERE run_type = 'test_evaluation' AND status = 'FINISHED' AND test_f2 IS NOT NULL
), h AS (
    SELECT *, greatest(coalesce(max(test_f2) OVER (ORDER BY start_time, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS champion_before,
        max(test_f2) OVER (PARTITION BY feature_version ORDER BY start_time, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_fv
    FROM t
), ch AS (
    SELECT run_id, start_time, CASE WHEN test_f2 > champion_before THEN 'promoted' ELSE 'staged' END AS decision,
        champion_before, test_f2 - best_fv AS margin FROM h
), champ AS (SELECT run_id FROM ch WHERE decision = 'promoted' ORDER BY start_time DESC, run_id DESC LIMIT 1),
tune AS (SELECT arg_max(run_id, (tuned_f2, start_time, run_id)) AS run_id FROM runs WHERE run_type = 'tuning' AND tuned_f2 IS NOT NULL GROUP BY model_type),
base AS (SELECT arg_max(run_id, (start_time, run_id)) AS run_id FROM runs WHERE run_type = 'baseline' GROUP BY model_type)
SELECT run_id, CASE WHEN run_id IN (SELECT run_id FROM champ) THEN 'champion'
    WHEN selection_method = 'leaky_test' THEN 'leaky_test'
    WHEN run_id IN (SELECT run_id FROM tune) THEN 'best_tuning'
    WHEN run_id IN (SELECT run_id FROM base) THEN 'newest_baseline' ELSE 'remove' END AS reason
FROM runs
