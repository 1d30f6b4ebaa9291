-- Columns of the distinct films that have nulls, with count and percent.
WITH films AS (SELECT DISTINCT ON (id) * FROM movies)
SELECT * FROM (
    SELECT 'id' AS "column", count(*) FILTER (WHERE "id" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "id" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'title' AS "column", count(*) FILTER (WHERE "title" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "title" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'original_title' AS "column", count(*) FILTER (WHERE "original_title" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "original_title" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'overview' AS "column", count(*) FILTER (WHERE "overview" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "overview" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'tagline' AS "column", count(*) FILTER (WHERE "tagline" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "tagline" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'homepage' AS "column", count(*) FILTER (WHERE "homepage" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "homepage" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'original_language' AS "column", count(*) FILTER (WHERE "original_language" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "original_language" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'status' AS "column", count(*) FILTER (WHERE "status" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "status" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'release_date' AS "column", count(*) FILTER (WHERE "release_date" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "release_date" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'budget' AS "column", count(*) FILTER (WHERE "budget" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "budget" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'revenue' AS "column", count(*) FILTER (WHERE "revenue" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "revenue" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'runtime' AS "column", count(*) FILTER (WHERE "runtime" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "runtime" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'popularity' AS "column", count(*) FILTER (WHERE "popularity" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "popularity" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'vote_average' AS "column", count(*) FILTER (WHERE "vote_average" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "vote_average" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'vote_count' AS "column", count(*) FILTER (WHERE "vote_count" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "vote_count" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'genres' AS "column", count(*) FILTER (WHERE "genres" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "genres" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'keywords' AS "column", count(*) FILTER (WHERE "keywords" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "keywords" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'production_companies' AS "column", count(*) FILTER (WHERE "production_companies" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "production_companies" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'production_countries' AS "column", count(*) FILTER (WHERE "production_countries" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "production_countries" IS NULL) / count(*) AS pct_null FROM films
    UNION ALL SELECT 'spoken_languages' AS "column", count(*) FILTER (WHERE "spoken_languages" IS NULL) AS n_null, 100.0 * count(*) FILTER (WHERE "spoken_languages" IS NULL) / count(*) AS pct_null FROM films
) WHERE n_null > 0
