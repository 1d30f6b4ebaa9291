-- Films released up to 2013 with the requested features that exist.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
)
SELECT id, budget, runtime, popularity, vote_count FROM parsed WHERE year(rdate) <= 2013
