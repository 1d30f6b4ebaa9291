-- Threshold metrics at 0.5 of the stand-in score (rating / 10) on test films, with areas.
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
), sc AS (SELECT *, vote_average / 10.0 AS score FROM ulab), test AS (SELECT * FROM sc WHERE split = 'test'), counts AS (SELECT score, sum(hit) AS pos, count(*) - sum(hit) AS neg FROM test GROUP BY score),
pts AS (
    SELECT score, pos, neg, sum(pos) OVER (ORDER BY score DESC) AS cum_pos, sum(neg) OVER (ORDER BY score DESC) AS cum_neg,
        sum(pos) OVER () AS P, sum(neg) OVER () AS N
    FROM counts
), area AS (
    SELECT CASE WHEN any_value(P) > 0 THEN sum(pos / P * cum_pos / (cum_pos + cum_neg)) END AS avg_precision,
        CASE WHEN any_value(P) > 0 AND any_value(N) > 0 THEN sum(neg * (cum_pos - pos + 0.5 * pos)) / (any_value(P) * any_value(N)) END AS roc_auc
    FROM pts
), c AS (SELECT count(*) FILTER (WHERE score >= 0.5 AND hit = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND hit = 0) AS fp,
        count(*) FILTER (WHERE score < 0.5 AND hit = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND hit = 0) AS tn FROM test)
SELECT tp, fp, fn, tn, CASE WHEN CAST(tp AS DOUBLE) + fp = 0 THEN 0 ELSE CAST(tp AS DOUBLE) / (CAST(tp AS DOUBLE) + fp) END AS precision,
    CASE WHEN CAST(tp AS DOUBLE) + fn = 0 THEN 0 ELSE CAST(tp AS DOUBLE) / (CAST(tp AS DOUBLE) + fn) END AS recall,
    CASE WHEN 2 * CAST(tp AS DOUBLE) + fn + fp = 0 THEN 0 ELSE 2 * CAST(tp AS DOUBLE) / (2 * CAST(tp AS DOUBLE) + fn + fp) END AS f1,
    CASE WHEN 5 * CAST(tp AS DOUBLE) + 4 * fn + fp = 0 THEN 0 ELSE 5 * CAST(tp AS DOUBLE) / (5 * CAST(tp AS DOUBLE) + 4 * fn + fp) END AS f2, avg_precision, roc_auc FROM c, area
