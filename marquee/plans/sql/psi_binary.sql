-- Two-cell stability index of the homepage flag between baseline films and accepted requests.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), reqs AS (SELECT DISTINCT ON (request_id) * FROM score_requests), acc AS (
    SELECT request_id, coalesce(budget, 0) AS budget, coalesce(runtime, 0) AS runtime, len(coalesce(genres, [])) AS num_genres,
        CASE WHEN regexp_matches(coalesce(homepage, ''), '\S') THEN 1 ELSE 0 END AS has_homepage
    FROM reqs WHERE coalesce(budget, 0) >= 0 AND coalesce(runtime, 0) BETWEEN 0 AND 600
), ref AS (
    SELECT CAST(budget AS DOUBLE) AS budget, runtime, len(g) AS num_genres,
        CASE WHEN regexp_matches(coalesce(homepage, ''), '\S') THEN 1 ELSE 0 END AS has_homepage
    FROM (SELECT *, CASE WHEN json_valid(genres) AND json_type(genres) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(genres, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS g FROM parsed WHERE year(rdate) <= 2013)
), m AS (SELECT (SELECT avg(has_homepage) FROM ref) AS p, (SELECT avg(has_homepage) FROM acc) AS q)
SELECT p, q, CASE WHEN p > 0 AND p < 1 AND q > 0 AND q < 1 THEN (q - p) * ln(q / p) + (p - q) * ln((1 - q) / (1 - p)) END AS psi FROM m
