-- 1st and 99th percentile bounds of each column of usable films and the counts strictly outside.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
)
SELECT "column", lo, hi, CAST(n_below AS BIGINT) AS n_below, CAST(n_above AS BIGINT) AS n_above FROM (
    SELECT 'budget' AS "column", lo, hi, (SELECT count(*) FROM usable WHERE budget < lo) AS n_below, (SELECT count(*) FROM usable WHERE budget > hi) AS n_above FROM (SELECT quantile_cont(budget, 0.01) AS lo, quantile_cont(budget, 0.99) AS hi FROM usable)
    UNION ALL SELECT 'revenue' AS "column", lo, hi, (SELECT count(*) FROM usable WHERE revenue < lo) AS n_below, (SELECT count(*) FROM usable WHERE revenue > hi) AS n_above FROM (SELECT quantile_cont(revenue, 0.01) AS lo, quantile_cont(revenue, 0.99) AS hi FROM usable)
    UNION ALL SELECT 'runtime' AS "column", lo, hi, (SELECT count(*) FROM usable WHERE runtime < lo) AS n_below, (SELECT count(*) FROM usable WHERE runtime > hi) AS n_above FROM (SELECT quantile_cont(runtime, 0.01) AS lo, quantile_cont(runtime, 0.99) AS hi FROM usable)
    UNION ALL SELECT 'popularity' AS "column", lo, hi, (SELECT count(*) FROM usable WHERE popularity < lo) AS n_below, (SELECT count(*) FROM usable WHERE popularity > hi) AS n_above FROM (SELECT quantile_cont(popularity, 0.01) AS lo, quantile_cont(popularity, 0.99) AS hi FROM usable)
    UNION ALL SELECT 'vote_count' AS "column", lo, hi, (SELECT count(*) FROM usable WHERE vote_count < lo) AS n_below, (SELECT count(*) FROM usable WHERE vote_count > hi) AS n_above FROM (SELECT quantile_cont(vote_count, 0.01) AS lo, quantile_cont(vote_count, 0.99) AS hi FROM usable)
)
