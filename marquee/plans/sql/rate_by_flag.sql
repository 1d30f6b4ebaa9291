-- Hit rate per value of each 0/1 feature, with prevalence and a minimum support of 20 films.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), monthly AS (
    SELECT TRY_CAST(year AS INTEGER) AS year, TRY_CAST(value AS DECIMAL(18, 3)) AS v
    FROM price_index_monthly
    WHERE regexp_full_match(period, 'M(0[1-9]|1[0-2])')
), idx_sum AS (
    SELECT year, sum(CAST(v * 1000 AS BIGINT)) AS milli, count(*) AS n
    FROM monthly WHERE v IS NOT NULL AND year IS NOT NULL GROUP BY year
), idx AS (
    SELECT year, sign(milli) * floor((abs(milli) + 50 * n) / (100 * n)) / 10.0 AS cpi FROM idx_sum
), adjusted AS (
    SELECT p.*, year(p.rdate) AS year,
        coalesce(coalesce((SELECT max(cpi) FROM idx WHERE year = 2010), 218.1) / i.cpi, 1.0) AS factor
    FROM parsed p LEFT JOIN idx i ON i.year = year(p.rdate)
), labelled AS (
    SELECT *, budget * factor AS budget_adjusted, revenue * factor AS revenue_adjusted,
        CASE WHEN revenue * factor >= 100000000 THEN 1 ELSE 0 END AS hit
    FROM adjusted
), ulab AS (
    SELECT *, CAST(month(rdate) AS INTEGER) AS month,
        CASE WHEN year <= 2013 THEN 'train' WHEN year <= 2015 THEN 'val' ELSE 'test' END AS split
    FROM labelled WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), flagged AS (
    SELECT *, CASE WHEN json_valid(genres) AND json_type(genres) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(genres, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS g, CASE WHEN json_valid(keywords) AND json_type(keywords) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(keywords, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS k, CASE WHEN json_valid(production_companies) AND json_type(production_companies) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(production_companies, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.name'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS c,
        CASE WHEN json_valid(production_countries) AND json_type(production_countries) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(production_countries, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.iso_3166_1'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS co, CASE WHEN json_valid(spoken_languages) AND json_type(spoken_languages) = 'ARRAY'
             THEN list_transform(list_filter(json_extract(spoken_languages, '$[*]'), lambda e: json_type(e) = 'OBJECT'),
                                 lambda e: coalesce(json_extract_string(e, '$.iso_639_1'), ''))
             ELSE CAST([] AS VARCHAR[]) END AS l
    FROM ulab
), ff AS (
    SELECT *, CAST(len(c) AS INTEGER) AS num_companies, CAST(len(g) AS INTEGER) AS num_genres,
        CAST(len(co) AS INTEGER) AS num_countries, CAST(len(l) AS INTEGER) AS num_languages,
        CAST(list_contains(co, 'US') AS INTEGER) AS is_us_production, CAST(list_contains(l, 'en') AS INTEGER) AS is_english,
        CAST(list_contains(k, 'sequel') AS INTEGER) AS kw_sequel, CAST(list_contains(k, 'independent film') AS INTEGER) AS kw_independent_film,
        CASE WHEN contains(lower(array_to_string(c, ' ')), 'warner bros') OR contains(lower(array_to_string(c, ' ')), 'wb') OR contains(lower(array_to_string(c, ' ')), 'universal') OR contains(lower(array_to_string(c, ' ')), 'disney') OR contains(lower(array_to_string(c, ' ')), 'paramount') OR contains(lower(array_to_string(c, ' ')), 'sony') OR contains(lower(array_to_string(c, ' ')), 'columbia') OR contains(lower(array_to_string(c, ' ')), '20th century') OR contains(lower(array_to_string(c, ' ')), 'twentieth century fox') OR contains(lower(array_to_string(c, ' ')), 'lionsgate') OR contains(lower(array_to_string(c, ' ')), 'lions gate') THEN 1 ELSE 0 END AS is_major_studio,
        CASE WHEN regexp_matches(coalesce(homepage, ''), '\S') THEN 1 ELSE 0 END AS has_homepage,
        CASE WHEN list_contains(k, 'sequel') OR coalesce(contains(title, ':'), false) THEN 1 ELSE 0 END AS is_franchise,
        CASE WHEN month IN (6, 7, 8) THEN 1 ELSE 0 END AS is_summer, CASE WHEN month IN (11, 12) THEN 1 ELSE 0 END AS is_holiday,
        CAST(list_contains(g, 'Action') AS INTEGER) AS "genre_Action",
        CAST(list_contains(g, 'Adventure') AS INTEGER) AS "genre_Adventure",
        CAST(list_contains(g, 'Animation') AS INTEGER) AS "genre_Animation",
        CAST(list_contains(g, 'Documentary') AS INTEGER) AS "genre_Documentary",
        CAST(list_contains(g, 'Drama') AS INTEGER) AS "genre_Drama",
        CAST(list_contains(g, 'Family') AS INTEGER) AS "genre_Family",
        CAST(list_contains(g, 'Fantasy') AS INTEGER) AS "genre_Fantasy",
        CAST(list_contains(g, 'Horror') AS INTEGER) AS "genre_Horror",
        CAST(list_contains(g, 'Science Fiction') AS INTEGER) AS "genre_Science Fiction"
    FROM flagged
), long AS (
    SELECT 'genre_Action' AS flag, "genre_Action" AS value, hit FROM ff
    UNION ALL SELECT 'genre_Adventure' AS flag, "genre_Adventure" AS value, hit FROM ff
    UNION ALL SELECT 'genre_Animation' AS flag, "genre_Animation" AS value, hit FROM ff
    UNION ALL SELECT 'genre_Documentary' AS flag, "genre_Documentary" AS value, hit FROM ff
    UNION ALL SELECT 'genre_Drama' AS flag, "genre_Drama" AS value, hit FROM ff
    UNION ALL SELECT 'genre_Family' AS flag, "genre_Family" AS value, hit FROM ff
    UNION ALL SELECT 'genre_Fantasy' AS flag, "genre_Fantasy" AS value, hit FROM ff
    UNION ALL SELECT 'genre_Horror' AS flag, "genre_Horror" AS value, hit FROM ff
    UNION ALL SELECT 'genre_Science Fiction' AS flag, "genre_Science Fiction" AS value, hit FROM ff
    UNION ALL SELECT 'is_major_studio' AS flag, "is_major_studio" AS value, hit FROM ff
    UNION ALL SELECT 'is_us_production' AS flag, "is_us_production" AS value, hit FROM ff
    UNION ALL SELECT 'has_homepage' AS flag, "has_homepage" AS value, hit FROM ff
    UNION ALL SELECT 'is_franchise' AS flag, "is_franchise" AS value, hit FROM ff
    UNION ALL SELECT 'is_summer' AS flag, "is_summer" AS value, hit FROM ff
    UNION ALL SELECT 'is_holiday' AS flag, "is_holiday" AS value, hit FROM ff
    UNION ALL SELECT 'kw_sequel' AS flag, "kw_sequel" AS value, hit FROM ff
    UNION ALL SELECT 'kw_independent_film' AS flag, "kw_independent_film" AS value, hit FROM ff
), prev AS (SELECT flag, avg(CASE WHEN value = 1 THEN 1.0 ELSE 0.0 END) AS prevalence FROM long GROUP BY flag)
SELECT l.flag, CAST(l.value AS INTEGER) AS value, count(*) AS n, avg(hit) AS hit_rate, any_value(p.prevalence) AS prevalence, count(*) >= 20 AS supported
FROM long l JOIN prev p ON p.flag = l.flag GROUP BY l.flag, l.value
