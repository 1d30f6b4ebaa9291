-- Mean score and hit rate per split and uniform right-closed bin, with Brier scores.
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
), sc AS (SELECT *, vote_average / 10.0 AS score FROM ulab), test AS (SELECT * FROM sc WHERE split = 'test'), b AS (SELECT split, hit, score, CASE WHEN score > 0.1 THEN 1 ELSE 0 END + CASE WHEN score > 0.2 THEN 1 ELSE 0 END + CASE WHEN score > 0.30000000000000004 THEN 1 ELSE 0 END + CASE WHEN score > 0.4 THEN 1 ELSE 0 END + CASE WHEN score > 0.5 THEN 1 ELSE 0 END + CASE WHEN score > 0.6000000000000001 THEN 1 ELSE 0 END + CASE WHEN score > 0.7000000000000001 THEN 1 ELSE 0 END + CASE WHEN score > 0.8 THEN 1 ELSE 0 END + CASE WHEN score > 0.9 THEN 1 ELSE 0 END AS bin FROM sc),
s AS (SELECT split, avg(power(score - hit, 2)) AS brier, avg(hit) * (1 - avg(hit)) AS brier_base FROM sc GROUP BY split)
SELECT b.split, CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(score) AS mean_score, avg(hit) AS hit_rate, any_value(brier) AS brier, any_value(brier_base) AS brier_base
FROM b JOIN s ON s.split = b.split GROUP BY b.split, bin
