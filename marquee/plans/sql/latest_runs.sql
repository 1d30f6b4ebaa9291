-- Newest baseline and tuning run per model type, and the newest test run overall (ties by run_id descending).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_type, CASE WHEN run_type = 'test_evaluation' THEN '' ELSE model_type END
        ORDER BY start_time DESC, run_id DESC) AS rn
    FROM runs WHERE run_type IN ('baseline', 'tuning', 'test_evaluation')
)
SELECT run_type, model_type, run_id, start_time, cv_f2, val_f2, test_f2, tuned_f2, improvement FROM ranked WHERE rn = 1
