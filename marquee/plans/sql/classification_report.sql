-- Classification report at 0.5 of the stand-in score (rating / 10) on test films.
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
), sc AS (SELECT *, vote_average / 10.0 AS score FROM ulab), test AS (SELECT * FROM sc WHERE split = 'test'),
c AS (SELECT CAST(count(*) FILTER (WHERE score >= 0.5 AND hit = 1) AS DOUBLE) AS tp, CAST(count(*) FILTER (WHERE score >= 0.5 AND hit = 0) AS DOUBLE) AS fp,
        CAST(count(*) FILTER (WHERE score < 0.5 AND hit = 1) AS DOUBLE) AS fn, CAST(count(*) FILTER (WHERE score < 0.5 AND hit = 0) AS DOUBLE) AS tn FROM test),
k AS (SELECT *, tn + fp AS n0, tp + fn AS n1, tn + fp + tp + fn AS total,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
        CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN 2 * tp + fn + fp = 0 THEN 0 ELSE 2 * tp / (2 * tp + fn + fp) END AS f1s FROM c)
SELECT '0' AS class, CAST(tn AS BIGINT) AS pred_0, CAST(fp AS BIGINT) AS pred_1, p0 AS precision, r0 AS recall, f0 AS f1, CAST(n0 AS BIGINT) AS support FROM k
UNION ALL SELECT '1', CAST(fn AS BIGINT), CAST(tp AS BIGINT), p1, r1, f1s, CAST(n1 AS BIGINT) FROM k
UNION ALL SELECT 'accuracy', NULL, NULL, NULL, NULL, CASE WHEN total = 0 THEN 0 ELSE (tp + tn) / total END, CAST(total AS BIGINT) FROM k
UNION ALL SELECT 'macro avg', NULL, NULL, (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1s) / 2, CAST(total AS BIGINT) FROM k
UNION ALL SELECT 'weighted avg', NULL, NULL,
    CASE WHEN total = 0 THEN 0 ELSE (p0 * n0 + p1 * n1) / total END, CASE WHEN total = 0 THEN 0 ELSE (r0 * n0 + r1 * n1) / total END,
    CASE WHEN total = 0 THEN 0 ELSE (f0 * n0 + f1s * n1) / total END, CAST(total AS BIGINT) FROM k
