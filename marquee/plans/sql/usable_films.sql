-- Films dropped for each reason (a film may count under several) and the survivors.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
)
SELECT * FROM (
    SELECT 'budget_zero' AS reason, count(*) FILTER (WHERE budget = 0) AS n FROM parsed
    UNION ALL SELECT 'revenue_zero', count(*) FILTER (WHERE revenue = 0) FROM parsed
    UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE rdate IS NULL) FROM parsed
    UNION ALL SELECT 'kept', count(*) FILTER (WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL) FROM parsed
)
