-- Adjusted Fisher-Pearson skewness before and after ln(1 + x).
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
SELECT * FROM (
    SELECT 'budget' AS "column", (SELECT count(budget) FROM usable) AS n, (SELECT CASE WHEN count(x) >= 3 AND avg(power(x - mu, 2)) > 0 THEN sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END
        FROM (SELECT x, avg(x) OVER () AS mu FROM (SELECT CAST(budget AS DOUBLE) AS x FROM usable) WHERE x IS NOT NULL)) AS skew, (SELECT CASE WHEN count(x) >= 3 AND avg(power(x - mu, 2)) > 0 THEN sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END
        FROM (SELECT x, avg(x) OVER () AS mu FROM (SELECT CAST(CASE WHEN budget > -1 THEN ln(1 + budget) END AS DOUBLE) AS x FROM usable) WHERE x IS NOT NULL)) AS skew_log
    UNION ALL SELECT 'revenue' AS "column", (SELECT count(revenue) FROM usable) AS n, (SELECT CASE WHEN count(x) >= 3 AND avg(power(x - mu, 2)) > 0 THEN sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END
        FROM (SELECT x, avg(x) OVER () AS mu FROM (SELECT CAST(revenue AS DOUBLE) AS x FROM usable) WHERE x IS NOT NULL)) AS skew, (SELECT CASE WHEN count(x) >= 3 AND avg(power(x - mu, 2)) > 0 THEN sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END
        FROM (SELECT x, avg(x) OVER () AS mu FROM (SELECT CAST(CASE WHEN revenue > -1 THEN ln(1 + revenue) END AS DOUBLE) AS x FROM usable) WHERE x IS NOT NULL)) AS skew_log
    UNION ALL SELECT 'popularity' AS "column", (SELECT count(popularity) FROM usable) AS n, (SELECT CASE WHEN count(x) >= 3 AND avg(power(x - mu, 2)) > 0 THEN sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END
        FROM (SELECT x, avg(x) OVER () AS mu FROM (SELECT CAST(popularity AS DOUBLE) AS x FROM usable) WHERE x IS NOT NULL)) AS skew, (SELECT CASE WHEN count(x) >= 3 AND avg(power(x - mu, 2)) > 0 THEN sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END
        FROM (SELECT x, avg(x) OVER () AS mu FROM (SELECT CAST(CASE WHEN popularity > -1 THEN ln(1 + popularity) END AS DOUBLE) AS x FROM usable) WHERE x IS NOT NULL)) AS skew_log
    UNION ALL SELECT 'vote_count' AS "column", (SELECT count(vote_count) FROM usable) AS n, (SELECT CASE WHEN count(x) >= 3 AND avg(power(x - mu, 2)) > 0 THEN sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END
        FROM (SELECT x, avg(x) OVER () AS mu FROM (SELECT CAST(vote_count AS DOUBLE) AS x FROM usable) WHERE x IS NOT NULL)) AS skew, (SELECT CASE WHEN count(x) >= 3 AND avg(power(x - mu, 2)) > 0 THEN sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END
        FROM (SELECT x, avg(x) OVER () AS mu FROM (SELECT CAST(CASE WHEN vote_count > -1 THEN ln(1 + vote_count) END AS DOUBLE) AS x FROM usable) WHERE x IS NOT NULL)) AS skew_log
    UNION ALL SELECT 'runtime' AS "column", (SELECT count(runtime) FROM usable) AS n, (SELECT CASE WHEN count(x) >= 3 AND avg(power(x - mu, 2)) > 0 THEN sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END
        FROM (SELECT x, avg(x) OVER () AS mu FROM (SELECT CAST(runtime AS DOUBLE) AS x FROM usable) WHERE x IS NOT NULL)) AS skew, (SELECT CASE WHEN count(x) >= 3 AND avg(power(x - mu, 2)) > 0 THEN sqrt(count(x) * (count(x) - 1)) / (count(x) - 2) * avg(power(x - mu, 3)) / power(avg(power(x - mu, 2)), 1.5) END
        FROM (SELECT x, avg(x) OVER () AS mu FROM (SELECT CAST(CASE WHEN runtime > -1 THEN ln(1 + runtime) END AS DOUBLE) AS x FROM usable) WHERE x IS NOT NULL)) AS skew_log
)
