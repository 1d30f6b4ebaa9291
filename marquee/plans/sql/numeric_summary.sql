-- Count, mean, sample deviation, minimum, quartiles and maximum of numeric columns of usable films.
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
    SELECT 'budget' AS "column", count(budget) AS count, avg(budget) AS mean, stddev_samp(budget) AS std, CAST(min(budget) AS DOUBLE) AS min, quantile_cont(budget, 0.25) AS q25, quantile_cont(budget, 0.5) AS q50, quantile_cont(budget, 0.75) AS q75, CAST(max(budget) AS DOUBLE) AS max FROM usable
    UNION ALL SELECT 'revenue' AS "column", count(revenue) AS count, avg(revenue) AS mean, stddev_samp(revenue) AS std, CAST(min(revenue) AS DOUBLE) AS min, quantile_cont(revenue, 0.25) AS q25, quantile_cont(revenue, 0.5) AS q50, quantile_cont(revenue, 0.75) AS q75, CAST(max(revenue) AS DOUBLE) AS max FROM usable
    UNION ALL SELECT 'runtime' AS "column", count(runtime) AS count, avg(runtime) AS mean, stddev_samp(runtime) AS std, CAST(min(runtime) AS DOUBLE) AS min, quantile_cont(runtime, 0.25) AS q25, quantile_cont(runtime, 0.5) AS q50, quantile_cont(runtime, 0.75) AS q75, CAST(max(runtime) AS DOUBLE) AS max FROM usable
    UNION ALL SELECT 'popularity' AS "column", count(popularity) AS count, avg(popularity) AS mean, stddev_samp(popularity) AS std, CAST(min(popularity) AS DOUBLE) AS min, quantile_cont(popularity, 0.25) AS q25, quantile_cont(popularity, 0.5) AS q50, quantile_cont(popularity, 0.75) AS q75, CAST(max(popularity) AS DOUBLE) AS max FROM usable
    UNION ALL SELECT 'vote_average' AS "column", count(vote_average) AS count, avg(vote_average) AS mean, stddev_samp(vote_average) AS std, CAST(min(vote_average) AS DOUBLE) AS min, quantile_cont(vote_average, 0.25) AS q25, quantile_cont(vote_average, 0.5) AS q50, quantile_cont(vote_average, 0.75) AS q75, CAST(max(vote_average) AS DOUBLE) AS max FROM usable
    UNION ALL SELECT 'vote_count' AS "column", count(vote_count) AS count, avg(vote_count) AS mean, stddev_samp(vote_count) AS std, CAST(min(vote_count) AS DOUBLE) AS min, quantile_cont(vote_count, 0.25) AS q25, quantile_cont(vote_count, 0.5) AS q50, quantile_cont(vote_count, 0.75) AS q75, CAST(max(vote_count) AS DOUBLE) AS max FROM usable
)
