-- One row per JSON object of the cast array, with its 0-based position in the array.
WITH src AS (
    SELECT DISTINCT ON (movie_id) movie_id AS movie_id, "cast" AS cell FROM credits
), elems AS (
    SELECT movie_id, unnest(json_extract(cell, '$[*]')) AS e,
        unnest(range(CAST(json_array_length(cell) AS BIGINT))) AS pos
    FROM src WHERE json_valid(cell) AND json_type(cell) = 'ARRAY'
)
SELECT movie_id, CAST(pos AS INTEGER) AS pos,
    TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS person_id,
    coalesce(TRY_CAST(json_extract_string(e, '$.name') AS VARCHAR), '') AS name,
    coalesce(TRY_CAST(json_extract_string(e, '$.character') AS VARCHAR), '') AS character,
    coalesce(TRY_CAST(json_extract_string(e, '$.gender') AS INTEGER), 0) AS gender,
    coalesce(TRY_CAST(json_extract_string(e, '$.order') AS INTEGER), 999) AS cast_order
FROM elems WHERE json_type(e) = 'OBJECT'
