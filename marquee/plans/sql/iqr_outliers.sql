-- Values strictly outside the interquartile fences per column, and films with at least one.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), fences AS (
    SELECT 'budget' AS "column", q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM (SELECT quantile_cont(budget, 0.25) AS q1, quantile_cont(budget, 0.75) AS q3 FROM usable)
    UNION ALL SELECT 'revenue' AS "column", q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM (SELECT quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.75) AS q3 FROM usable)
    UNION ALL SELECT 'runtime' AS "column", q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM (SELECT quantile_cont(runtime, 0.25) AS q1, quantile_cont(runtime, 0.75) AS q3 FROM usable)
    UNION ALL SELECT 'popularity' AS "column", q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM (SELECT quantile_cont(popularity, 0.25) AS q1, quantile_cont(popularity, 0.75) AS q3 FROM usable)
    UNION ALL SELECT 'vote_average' AS "column", q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM (SELECT quantile_cont(vote_average, 0.25) AS q1, quantile_cont(vote_average, 0.75) AS q3 FROM usable)
    UNION ALL SELECT 'vote_count' AS "column", q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM (SELECT quantile_cont(vote_count, 0.25) AS q1, quantile_cont(vote_count, 0.75) AS q3 FROM usable)
), outs AS (
    SELECT u.id, 'budget' AS "column" FROM usable u, fences f WHERE f."column" = 'budget' AND (u.budget < f.lower_fence OR u.budget > f.upper_fence)
    UNION ALL SELECT u.id, 'revenue' AS "column" FROM usable u, fences f WHERE f."column" = 'revenue' AND (u.revenue < f.lower_fence OR u.revenue > f.upper_fence)
    UNION ALL SELECT u.id, 'runtime' AS "column" FROM usable u, fences f WHERE f."column" = 'runtime' AND (u.runtime < f.lower_fence OR u.runtime > f.upper_fence)
    UNION ALL SELECT u.id, 'popularity' AS "column" FROM usable u, fences f WHERE f."column" = 'popularity' AND (u.popularity < f.lower_fence OR u.popularity > f.upper_fence)
    UNION ALL SELECT u.id, 'vote_average' AS "column" FROM usable u, fences f WHERE f."column" = 'vote_average' AND (u.vote_average < f.lower_fence OR u.vote_average > f.upper_fence)
    UNION ALL SELECT u.id, 'vote_count' AS "column" FROM usable u, fences f WHERE f."column" = 'vote_count' AND (u.vote_count < f.lower_fence OR u.vote_count > f.upper_fence)
), total AS (SELECT count(*) AS n FROM usable)
SELECT f."column", f.lower_fence, f.upper_fence, count(o.id) AS n_outliers, 100.0 * count(o.id) / any_value(t.n) AS pct
FROM fences f CROSS JOIN total t LEFT JOIN outs o ON o."column" = f."column"
GROUP BY f."column", f.lower_fence, f.upper_fence
UNION ALL
SELECT '*', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), (SELECT count(DISTINCT id) FROM outs), 100.0 * (SELECT count(DISTINCT id) FROM outs) / (SELECT n FROM total)
