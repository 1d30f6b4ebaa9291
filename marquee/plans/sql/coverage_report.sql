-- Per column of the distinct films: non-null share, non-zero share (numeric), distinct values and type.
WITH films AS (SELECT DISTINCT ON (id) * FROM movies)
SELECT * FROM (
    SELECT 'id' AS "column", 100.0 * count("id") / count(*) AS pct_non_null, 100.0 * (count(*) - count(*) FILTER (WHERE "id" = 0)) / count(*) AS pct_non_zero, count(DISTINCT "id") AS n_distinct, 'bigint' AS dtype FROM films
    UNION ALL SELECT 'title' AS "column", 100.0 * count("title") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "title") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'original_title' AS "column", 100.0 * count("original_title") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "original_title") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'overview' AS "column", 100.0 * count("overview") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "overview") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'tagline' AS "column", 100.0 * count("tagline") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "tagline") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'homepage' AS "column", 100.0 * count("homepage") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "homepage") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'original_language' AS "column", 100.0 * count("original_language") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "original_language") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'status' AS "column", 100.0 * count("status") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "status") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'release_date' AS "column", 100.0 * count("release_date") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "release_date") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'budget' AS "column", 100.0 * count("budget") / count(*) AS pct_non_null, 100.0 * (count(*) - count(*) FILTER (WHERE "budget" = 0)) / count(*) AS pct_non_zero, count(DISTINCT "budget") AS n_distinct, 'bigint' AS dtype FROM films
    UNION ALL SELECT 'revenue' AS "column", 100.0 * count("revenue") / count(*) AS pct_non_null, 100.0 * (count(*) - count(*) FILTER (WHERE "revenue" = 0)) / count(*) AS pct_non_zero, count(DISTINCT "revenue") AS n_distinct, 'bigint' AS dtype FROM films
    UNION ALL SELECT 'runtime' AS "column", 100.0 * count("runtime") / count(*) AS pct_non_null, 100.0 * (count(*) - count(*) FILTER (WHERE "runtime" = 0)) / count(*) AS pct_non_zero, count(DISTINCT "runtime") AS n_distinct, 'double' AS dtype FROM films
    UNION ALL SELECT 'popularity' AS "column", 100.0 * count("popularity") / count(*) AS pct_non_null, 100.0 * (count(*) - count(*) FILTER (WHERE "popularity" = 0)) / count(*) AS pct_non_zero, count(DISTINCT "popularity") AS n_distinct, 'double' AS dtype FROM films
    UNION ALL SELECT 'vote_average' AS "column", 100.0 * count("vote_average") / count(*) AS pct_non_null, 100.0 * (count(*) - count(*) FILTER (WHERE "vote_average" = 0)) / count(*) AS pct_non_zero, count(DISTINCT "vote_average") AS n_distinct, 'double' AS dtype FROM films
    UNION ALL SELECT 'vote_count' AS "column", 100.0 * count("vote_count") / count(*) AS pct_non_null, 100.0 * (count(*) - count(*) FILTER (WHERE "vote_count" = 0)) / count(*) AS pct_non_zero, count(DISTINCT "vote_count") AS n_distinct, 'bigint' AS dtype FROM films
    UNION ALL SELECT 'genres' AS "column", 100.0 * count("genres") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "genres") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'keywords' AS "column", 100.0 * count("keywords") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "keywords") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'production_companies' AS "column", 100.0 * count("production_companies") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "production_companies") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'production_countries' AS "column", 100.0 * count("production_countries") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "production_countries") AS n_distinct, 'string' AS dtype FROM films
    UNION ALL SELECT 'spoken_languages' AS "column", 100.0 * count("spoken_languages") / count(*) AS pct_non_null, CAST(NULL AS DOUBLE) AS pct_non_zero, count(DISTINCT "spoken_languages") AS n_distinct, 'string' AS dtype FROM films
)
