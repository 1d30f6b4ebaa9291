-- Replay of finished test runs: promoted when strictly above the champion score, else staged.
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
)
SELECT run_id, decision, champion_before, margin FROM ch
