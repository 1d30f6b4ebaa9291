-- Per director of usable films: films directed minus one (not below 0) and distinct cast names.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), crew_src AS (
    SELECT DISTINCT ON (movie_id) movie_id, crew AS cell FROM credits
), crew_elems AS (
    SELECT movie_id, unnest(json_extract(cell, '$[*]')) AS e,
        unnest(range(CAST(json_array_length(cell) AS BIGINT))) AS pos
    FROM crew_src WHERE json_valid(cell) AND json_type(cell) = 'ARRAY'
), crew AS (
    SELECT movie_id, pos, coalesce(json_extract_string(e, '$.name'), '') AS name,
        coalesce(json_extract_string(e, '$.job'), '') AS job
    FROM crew_elems WHERE json_type(e) = 'OBJECT'
), roles AS (
    SELECT movie_id,
        arg_min(name, pos) FILTER (WHERE job = 'Director') AS director,
        arg_min(name, pos) FILTER (WHERE job = 'Director of Photography') AS cinematographer
    FROM crew GROUP BY movie_id
), cast_src AS (
    SELECT DISTINCT ON (movie_id) movie_id, "cast" AS cell FROM credits
), cast_elems AS (
    SELECT movie_id, unnest(json_extract(cell, '$[*]')) AS e FROM cast_src WHERE json_valid(cell) AND json_type(cell) = 'ARRAY'
), castb AS (
    SELECT movie_id, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS person_id,
        coalesce(json_extract_string(e, '$.name'), '') AS name,
        coalesce(TRY_CAST(json_extract_string(e, '$.order') AS INTEGER), 999) AS cast_order
    FROM cast_elems WHERE json_type(e) = 'OBJECT'
), d AS (
    SELECT r.movie_id, r.director FROM roles r JOIN usable u ON u.id = r.movie_id WHERE regexp_matches(coalesce(r.director, ''), '\S')
)
SELECT director, CAST(greatest(count(*) - 1, 0) AS INTEGER) AS credits,
    (SELECT count(DISTINCT c.name) FROM castb c JOIN d d2 ON d2.movie_id = c.movie_id WHERE d2.director = d.director AND c.name <> '') AS distinct_cast
FROM d GROUP BY director
