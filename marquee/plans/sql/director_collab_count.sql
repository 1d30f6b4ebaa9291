-- Earlier usable films of the same director and director of photography; 0 if either is blank.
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
), ur AS (
    SELECT u.id, u.rdate, coalesce(r.director, '') AS director, coalesce(r.cinematographer, '') AS cinematographer
    FROM usable u LEFT JOIN roles r ON r.movie_id = u.id
)
SELECT f.id, CAST(CASE WHEN f.director = '' OR f.cinematographer = '' THEN 0 ELSE
    (SELECT count(*) FROM ur g WHERE g.director = f.director AND g.cinematographer = f.cinematographer AND g.rdate < f.rdate)
    END AS INTEGER) AS director_collab_count
FROM ur f
