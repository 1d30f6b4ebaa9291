-- Flags of the twenty most frequent keywords (repeats counted, ties by name) per usable film.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), kw AS (SELECT id, CASE WHEN json_valid(keywords) AND json_type(keywords) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(keywords, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS k FROM usable),
counts AS (SELECT name, count(*) AS n FROM (SELECT unnest(k) AS name FROM kw) GROUP BY name),
top AS (SELECT name, row_number() OVER (ORDER BY n DESC, name) AS rank FROM counts ORDER BY n DESC, name LIMIT 20)
SELECT id, 'kw_' || regexp_replace(lower(name), '[ -]', '_', 'g') AS "column", CAST(rank AS INTEGER) AS rank,
    CAST(list_contains(k, name) AS INTEGER) AS flag
FROM kw, top
