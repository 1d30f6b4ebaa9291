-- First plausibility rule each film breaks; a null operand never breaks a rule.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), ruled AS (
    SELECT id, CASE
        WHEN coalesce(runtime < 40 OR runtime > 300, false) THEN 'runtime_range'
        WHEN coalesce(year(rdate) < 1900, false) THEN 'year_min'
        WHEN coalesce(vote_average < 1 AND vote_count < 10, false) THEN 'low_rating'
    END AS broken_rule
    FROM parsed
)
SELECT id, broken_rule, broken_rule IS NULL AS kept FROM ruled
