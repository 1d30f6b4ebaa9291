-- Company value per request: exact name matches, else the first key containing or contained in each name, else the prior.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), r AS (SELECT *, revenue / budget AS roi FROM usable),
cap AS (SELECT quantile_cont(roi, 0.99) AS c FROM r),
rc AS (SELECT r.*, CASE WHEN roi > c THEN c ELSE roi END AS roi_capped FROM r, cap), cast_src AS (
    SELECT DISTINCT ON (movie_id) movie_id, "cast" AS cell FROM credits
), cast_elems AS (
    SELECT movie_id, unnest(json_extract(cell, '$[*]')) AS e FROM cast_src WHERE json_valid(cell) AND json_type(cell) = 'ARRAY'
), castb AS (
    SELECT movie_id, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS person_id,
        coalesce(json_extract_string(e, '$.name'), '') AS name,
        coalesce(TRY_CAST(json_extract_string(e, '$.order') AS INTEGER), 999) AS cast_order
    FROM cast_elems WHERE json_type(e) = 'OBJECT'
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
), prior AS (SELECT coalesce(avg(roi_capped), 4.7) AS p FROM rc),
apps AS (
    SELECT 'actor' AS kind, lower(c.name) AS name, rc.roi_capped FROM castb c JOIN rc ON rc.id = c.movie_id WHERE c.cast_order <= 2
    UNION ALL
    SELECT 'director', lower(r.director), rc.roi_capped FROM roles r JOIN rc ON rc.id = r.movie_id WHERE regexp_matches(coalesce(r.director, ''), '\S')
    UNION ALL
    SELECT 'company', lower(name), roi_capped FROM (SELECT roi_capped, unnest(CASE WHEN json_valid(production_companies) AND json_type(production_companies) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(production_companies, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END) AS name FROM rc) WHERE name <> ''
), snap AS (
    SELECT kind, name, (sum(roi_capped) + 5 * (SELECT p FROM prior)) / (count(*) + 5) AS value FROM apps GROUP BY kind, name
), reqs AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
names AS (SELECT request_id, lower(trim(n)) AS name FROM (SELECT request_id, unnest(coalesce(production_companies, [])) AS n FROM reqs)),
nn AS (SELECT * FROM names WHERE name <> ''),
keys AS (SELECT name AS key, value FROM snap WHERE kind = 'company'),
ex AS (SELECT nn.request_id, avg(k.value) AS v FROM nn JOIN keys k ON k.key = nn.name GROUP BY nn.request_id),
miss AS (SELECT * FROM nn WHERE request_id NOT IN (SELECT request_id FROM ex)),
firstkey AS (SELECT m.name, min(k.key) AS key FROM (SELECT DISTINCT name FROM miss) m JOIN keys k
    ON contains(k.key, m.name) OR contains(m.name, k.key) GROUP BY m.name),
sub AS (SELECT miss.request_id, avg(k.value) AS v FROM miss JOIN firstkey f ON f.name = miss.name JOIN keys k ON k.key = f.key GROUP BY miss.request_id)
SELECT r.request_id, ln(1 + coalesce(ex.v, sub.v, (SELECT p FROM prior))) AS company_roi,
    CASE WHEN ex.v IS NOT NULL THEN 'exact' WHEN sub.v IS NOT NULL THEN 'substring' ELSE 'none' END AS match
FROM reqs r LEFT JOIN ex ON ex.request_id = r.request_id LEFT JOIN sub ON sub.request_id = r.request_id
