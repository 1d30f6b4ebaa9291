-- Year, month, decade, season flags and season label of each valid release date.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
)
SELECT id, CAST(year(rdate) AS INTEGER) AS year, CAST(month(rdate) AS INTEGER) AS month,
    CAST(floor(year(rdate) / 10) * 10 AS INTEGER) AS decade,
    CASE WHEN rdate IS NULL THEN NULL WHEN month(rdate) IN (6, 7, 8) THEN 1 ELSE 0 END AS is_summer,
    CASE WHEN rdate IS NULL THEN NULL WHEN month(rdate) IN (11, 12) THEN 1 ELSE 0 END AS is_holiday,
    CASE WHEN month(rdate) IN (12, 1, 2) THEN 'winter' WHEN month(rdate) IN (3, 4, 5) THEN 'spring'
         WHEN month(rdate) IN (6, 7, 8) THEN 'summer' WHEN month(rdate) IN (9, 10, 11) THEN 'autumn' END AS season
FROM parsed
