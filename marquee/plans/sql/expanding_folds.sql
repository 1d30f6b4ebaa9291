-- Five ordered validation blocks of n // 6 films, each trained on every earlier film.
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
), folds AS (SELECT fold FROM range(1, 6) t(fold)),
b AS (SELECT any_value(n) // 6 AS b, any_value(n) AS n FROM pos)
SELECT CAST(fold AS INTEGER) AS fold, id,
    CASE WHEN position < b.n - (5 - fold + 1) * b.b THEN 'train' ELSE 'val' END AS role
FROM pos, folds, b
WHERE b.b > 0 AND position < b.n - (5 - fold) * b.b
