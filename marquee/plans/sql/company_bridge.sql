-- One row per JSON object of the production_companies array, with its 0-based position in the array.
WITH src AS (
    SELECT DISTINCT ON (id) id AS movie_id, "production_companies" AS cell FROM movies
), elems AS (
    SELECT movie_id, unnest(json_extract(cell, '$[*]')) AS e,
        unnest(range(CAST(json_array_length(cell) AS BIGINT))) AS pos
    FROM src WHERE json_valid(cell) AND json_type(cell) = 'ARRAY'
)
SELECT movie_id, CAST(pos AS INTEGER) AS pos,
    TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS company_id,
    coalesce(TRY_CAST(json_extract_string(e, '$.name') AS VARCHAR), '') AS company_name
FROM elems WHERE json_type(e) = 'OBJECT'
