-- Rows, distinct entities, distinct parents and rows per parent of each bridge table.
SELECT * FROM (
    SELECT 'cast' AS bridge, count(*) AS rows, count(DISTINCT ent) AS entities, count(DISTINCT movie_id) AS parents, count(*) / count(DISTINCT movie_id) AS per_parent FROM (SELECT movie_id, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS ent FROM (
        SELECT movie_id, unnest(json_extract(cell, '$[*]')) AS e FROM (SELECT DISTINCT ON (movie_id) movie_id AS movie_id, "cast" AS cell FROM credits)
        WHERE json_valid(cell) AND json_type(cell) = 'ARRAY') WHERE json_type(e) = 'OBJECT')
    UNION ALL SELECT 'crew' AS bridge, count(*) AS rows, count(DISTINCT ent) AS entities, count(DISTINCT movie_id) AS parents, count(*) / count(DISTINCT movie_id) AS per_parent FROM (SELECT movie_id, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS ent FROM (
        SELECT movie_id, unnest(json_extract(cell, '$[*]')) AS e FROM (SELECT DISTINCT ON (movie_id) movie_id AS movie_id, "crew" AS cell FROM credits)
        WHERE json_valid(cell) AND json_type(cell) = 'ARRAY') WHERE json_type(e) = 'OBJECT')
    UNION ALL SELECT 'keywords' AS bridge, count(*) AS rows, count(DISTINCT ent) AS entities, count(DISTINCT movie_id) AS parents, count(*) / count(DISTINCT movie_id) AS per_parent FROM (SELECT movie_id, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS ent FROM (
        SELECT movie_id, unnest(json_extract(cell, '$[*]')) AS e FROM (SELECT DISTINCT ON (id) id AS movie_id, "keywords" AS cell FROM movies)
        WHERE json_valid(cell) AND json_type(cell) = 'ARRAY') WHERE json_type(e) = 'OBJECT')
    UNION ALL SELECT 'companies' AS bridge, count(*) AS rows, count(DISTINCT ent) AS entities, count(DISTINCT movie_id) AS parents, count(*) / count(DISTINCT movie_id) AS per_parent FROM (SELECT movie_id, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS ent FROM (
        SELECT movie_id, unnest(json_extract(cell, '$[*]')) AS e FROM (SELECT DISTINCT ON (id) id AS movie_id, "production_companies" AS cell FROM movies)
        WHERE json_valid(cell) AND json_type(cell) = 'ARRAY') WHERE json_type(e) = 'OBJECT')
)
