-- False positives and negatives per release year and budget quartile of test films.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), monthly AS (
    SELECT TRY_CAST(year AS INTEGER) AS year, TRY_CAST(value AS DECIMAL(18, 3)) AS v
    FROM price_index_monthly
    WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])')
), idx_sum AS (
    SELECT year, sum(CAST(v * 1000 AS BIGINT)) AS milli, count(*) AS n
    FROM monthly WHERE v IS NOT NULL AND year IS NOT NULL GROUP BY year
), idx AS (
    SELECT year, sign(milli) * floor((abs(milli) + 50 * n) / (100 * n)) / 10.0 AS cpi FROM idx_sum
), adjusted AS (
    SELECT p.*, year(p.rdate) AS year,
        coalesce(coalesce((SELECT max(cpi) FROM idx WHERE year = 2010), 218.1) / i.cpi, 1.0) AS factor
    FROM parsed p LEFT JOIN idx i ON i.year = year(p.rdate)
), labelled AS (
    SELECT *, budget * factor AS budget_adjusted, revenue * factor AS revenue_adjusted,
        CASE WHEN revenue * factor >= 100000000 THEN 1 ELSE 0 END AS hit
    FROM adjusted
), ulab AS (
    SELECT *, CAST(month(rdate) AS INTEGER) AS month,
        CASE WHEN year <= 2013 THEN 'train' WHEN year <= 2015 THEN 'val' ELSE 'test' END AS split
    FROM labelled WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), q AS (SELECT quantile_cont(budget_adjusted, [0.25, 0.5, 0.75]) AS e FROM ulab),
quart AS (
    SELECT ulab.*, CASE WHEN budget_adjusted <= e[1] THEN 1 WHEN budget_adjusted <= e[2] THEN 2
        WHEN budget_adjusted <= e[3] THEN 3 ELSE 4 END AS quartile
    FROM ulab, q
), test AS (SELECT *, vote_average / 10.0 AS score FROM quart WHERE split = 'test'), tagged AS (SELECT *, CASE WHEN score >= 0.5 AND hit = 1 THEN 'TP' WHEN score >= 0.5 THEN 'FP' WHEN hit = 1 THEN 'FN' ELSE 'TN' END AS tag FROM test),
s AS (SELECT 'year' AS kind, CAST(year AS INTEGER) AS value, tag FROM tagged UNION ALL SELECT 'quartile', CAST(quartile AS INTEGER), tag FROM tagged)
SELECT kind, value, count(*) AS n, count(*) FILTER (WHERE tag = 'FP') AS fp, count(*) FILTER (WHERE tag = 'FN') AS fn,
    (count(*) FILTER (WHERE tag = 'FP') + count(*) FILTER (WHERE tag = 'FN')) / count(*) AS error_rate
FROM s GROUP BY kind, value
