-- Hit rate and count per value of several segmentations, beside the overall rate.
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
), seg AS (
    SELECT 'budget_quartile' AS segmentation, CAST(quartile AS VARCHAR) AS value, hit FROM quart
    UNION ALL SELECT 'season', CASE WHEN month IN (12, 1, 2) THEN 'winter' WHEN month IN (3, 4, 5) THEN 'spring'
        WHEN month IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END, hit FROM ulab
    UNION ALL SELECT 'decade', CAST(CAST(floor(year / 10) * 10 AS INTEGER) AS VARCHAR), hit FROM ulab
    UNION ALL SELECT 'split', split, hit FROM ulab
    UNION ALL SELECT 'budget_band', coalesce(CASE WHEN budget_adjusted / 1000000.0 > 0 AND budget_adjusted / 1000000.0 <= 10 THEN '0-10' WHEN budget_adjusted / 1000000.0 > 10 AND budget_adjusted / 1000000.0 <= 30 THEN '10-30' WHEN budget_adjusted / 1000000.0 > 30 AND budget_adjusted / 1000000.0 <= 60 THEN '30-60' WHEN budget_adjusted / 1000000.0 > 60 AND budget_adjusted / 1000000.0 <= 100 THEN '60-100' WHEN budget_adjusted / 1000000.0 > 100 AND budget_adjusted / 1000000.0 <= 200 THEN '100-200' WHEN budget_adjusted / 1000000.0 > 200 AND budget_adjusted / 1000000.0 <= 400 THEN '200-400' END, 'null'), hit FROM ulab
)
SELECT segmentation, value, count(*) AS n, avg(hit) AS hit_rate, (SELECT avg(hit) FROM ulab) AS overall_rate
FROM seg GROUP BY segmentation, value
