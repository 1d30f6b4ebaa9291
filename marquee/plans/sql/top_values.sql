-- Ten most frequent non-empty keywords and companies over usable films (ties by name).
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), names AS (
    SELECT 'keyword' AS kind, unnest(CASE WHEN json_valid(keywords) AND json_type(keywords) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(keywords, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END) AS name FROM usable
    UNION ALL SELECT 'company', unnest(CASE WHEN json_valid(production_companies) AND json_type(production_companies) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(production_companies, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END) FROM usable
), c AS (SELECT kind, name, count(*) AS count FROM names WHERE name <> '' GROUP BY kind, name),
r AS (SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY count DESC, name) AS INTEGER) AS rank, name, count FROM c)
SELECT * FROM r WHERE rank <= 10
