-- ln(1 + x) beside money and audience columns.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
)
SELECT id, CASE WHEN budget > -1 THEN ln(1 + budget) END AS budget_log,
    CASE WHEN revenue > -1 THEN ln(1 + revenue) END AS revenue_log,
    CASE WHEN popularity > -1 THEN ln(1 + popularity) END AS popularity_log,
    CASE WHEN vote_count > -1 THEN ln(1 + vote_count) END AS vote_count_log
FROM parsed
