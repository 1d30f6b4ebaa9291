-- Studio alias found as a plain substring of the lower-cased, space-joined company names.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), lists AS (
    SELECT *,
        CASE WHEN json_valid(genres) AND json_type(genres) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(genres, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS g,
        CASE WHEN json_valid(keywords) AND json_type(keywords) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(keywords, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS k,
        CASE WHEN json_valid(production_companies) AND json_type(production_companies) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(production_companies, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS c,
        CASE WHEN json_valid(production_countries) AND json_type(production_countries) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(production_countries, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.iso_3166_1'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS co,
        CASE WHEN json_valid(spoken_languages) AND json_type(spoken_languages) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(spoken_languages, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.iso_639_1'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS l
    FROM parsed
), joined AS (SELECT id, lower(array_to_string(c, ' ')) AS s FROM lists)
SELECT id, CASE WHEN contains(s, 'warner bros') OR contains(s, 'wb') OR contains(s, 'universal') OR contains(s, 'disney') OR contains(s, 'paramount') OR contains(s, 'sony') OR contains(s, 'columbia') OR contains(s, '20th century') OR contains(s, 'twentieth century fox') OR contains(s, 'lionsgate') OR contains(s, 'lions gate') THEN 1 ELSE 0 END AS is_major_studio FROM joined
