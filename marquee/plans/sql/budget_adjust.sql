-- Budget and revenue in base-year money via the yearly index (factor 1 for unknown years).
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
)
SELECT id, factor, budget_adjusted, revenue_adjusted FROM labelled
