-- Stability index of runtime over ten equal-width baseline bins (catalogue up to 2013 against accepted requests).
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
),
rv AS (SELECT runtime AS v FROM ref WHERE runtime IS NOT NULL), pv AS (SELECT runtime AS v FROM acc WHERE runtime IS NOT NULL),
rg AS (SELECT min(v) - 1e-9 AS lo, max(v) + 1e-9 AS hi FROM rv),
bins AS (SELECT b FROM range(0, 10) t(b)),
rb AS (SELECT (SELECT count(*) FROM range(1, 10) e(i) WHERE v >= lo + i * ((hi - lo) / 10)) AS b FROM rv, rg WHERE v BETWEEN lo AND hi),
pb AS (SELECT (SELECT count(*) FROM range(1, 10) e(i) WHERE v >= lo + i * ((hi - lo) / 10)) AS b FROM pv, rg WHERE v BETWEEN lo AND hi),
shares AS (
    SELECT bins.b, greatest((SELECT count(*) FROM rb WHERE rb.b = bins.b) / (SELECT count(*) FROM rv), 1e-6) AS p,
        greatest((SELECT count(*) FROM pb WHERE pb.b = bins.b) / (SELECT count(*) FROM pv), 1e-6) AS q
    FROM bins
)
SELECT CAST(b AS INTEGER) AS bin, p, q, sum((q - p) * ln(q / p)) OVER () AS psi FROM shares
