-- Sliding folds of eight training and two validation years that meet the size and class rules.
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
), per_year AS (SELECT year, count(*) AS n, sum(hit) AS pos FROM ulab GROUP BY year),
span AS (SELECT min(year) AS y0, max(year) AS y1 FROM per_year),
folds AS (SELECT y0 + i AS ts FROM span, generate_series(0, y1 - y0 - 9) g(i)),
stats AS (
    SELECT ts, sum(n) FILTER (WHERE year <= ts + 7) AS n_train, sum(n) FILTER (WHERE year > ts + 7) AS n_val,
        sum(pos) FILTER (WHERE year <= ts + 7) AS p_train, sum(pos) FILTER (WHERE year > ts + 7) AS p_val
    FROM folds JOIN per_year ON year BETWEEN ts AND ts + 9 GROUP BY ts
)
SELECT CAST(ts AS VARCHAR) || '-' || CAST(ts + 7 AS VARCHAR) AS train_period,
    CAST(ts + 8 AS VARCHAR) || '-' || CAST(ts + 9 AS VARCHAR) AS val_period,
    CAST(ts + 9 AS INTEGER) AS val_end, CAST(n_train AS BIGINT) AS n_train, CAST(n_val AS BIGINT) AS n_val,
    p_val / n_val AS hit_rate_val
FROM stats
WHERE n_train >= 150 AND n_val >= 30 AND p_train > 0 AND p_train < n_train AND p_val > 0 AND p_val < n_val
