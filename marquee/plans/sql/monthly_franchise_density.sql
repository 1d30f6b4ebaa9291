-- Franchise share among usable films of the same release year and month, the film included.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), f AS (
    SELECT id, year(rdate) AS y, month(rdate) AS m,
        CASE WHEN list_contains(CASE WHEN json_valid(keywords) AND json_type(keywords) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(keywords, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END, 'sequel') OR coalesce(contains(title, ':'), false) THEN 1 ELSE 0 END AS fr
    FROM usable
)
SELECT id, avg(fr) OVER (PARTITION BY y, m) AS density FROM f
