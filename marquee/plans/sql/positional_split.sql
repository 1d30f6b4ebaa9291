-- 70/15/15 split by position in release order (date, then id).
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), pos AS (
    SELECT id, row_number() OVER (ORDER BY rdate, id) - 1 AS position, count(*) OVER () AS n FROM usable
)
SELECT id, CAST(position AS BIGINT) AS position,
    CASE WHEN position < floor(n * CAST(0.70 AS DOUBLE)) THEN 'train'
         WHEN position < floor(n * CAST(0.85 AS DOUBLE)) THEN 'val' ELSE 'test' END AS split
FROM pos
