-- Catalogue franchise share for the request's year and month, else its month over all years, else 0.3.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), reqs AS (SELECT DISTINCT ON (request_id) * FROM score_requests), f AS (
    SELECT year(rdate) AS y, month(rdate) AS m,
        CASE WHEN list_contains(CASE WHEN json_valid(keywords) AND json_type(keywords) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(keywords, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END, 'sequel') OR coalesce(contains(title, ':'), false) THEN 1 ELSE 0 END AS fr
    FROM usable
), ym AS (SELECT y, m, avg(fr) AS d FROM f GROUP BY y, m), mo AS (SELECT m, avg(fr) AS d FROM f GROUP BY m),
rd AS (SELECT request_id, CASE WHEN regexp_full_match(release_date, '[0-9]{4}') THEN make_date(CAST(release_date AS INTEGER), 1, 1)
        WHEN length(release_date) >= 10 AND regexp_full_match(substr(release_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(substr(release_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d FROM reqs)
SELECT rd.request_id, coalesce(ym.d, mo.d, 0.3) AS density,
    CASE WHEN ym.d IS NOT NULL THEN 'year_month' WHEN mo.d IS NOT NULL THEN 'month' ELSE 'default' END AS source
FROM rd LEFT JOIN ym ON ym.y = year(rd.d) AND ym.m = month(rd.d) LEFT JOIN mo ON mo.m = month(rd.d)
