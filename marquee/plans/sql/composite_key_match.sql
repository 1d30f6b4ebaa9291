-- Usable films matched to catalogue films on (budget, year, month, runtime), nulls matching; first match by smallest id.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
),
cal AS (SELECT id, budget, year(rdate) AS year, CAST(month(rdate) AS INTEGER) AS month, runtime, revenue FROM parsed),
usable AS (SELECT c.id, c.budget, c.year, c.month, c.runtime FROM cal c JOIN parsed p ON p.id = c.id WHERE p.budget > 0 AND p.revenue > 0 AND p.rdate IS NOT NULL),
reduced AS (SELECT budget, year, month, runtime, min(id) AS matched_id, arg_min(revenue, id) AS revenue, count(*) AS matches FROM cal GROUP BY ALL)
SELECT u.id, u.budget, u.year, u.month, u.runtime, r.matched_id, r.revenue, coalesce(r.matches, 0) AS matches
FROM usable u LEFT JOIN reduced r
  ON u.budget IS NOT DISTINCT FROM r.budget AND u.year IS NOT DISTINCT FROM r.year
 AND u.month IS NOT DISTINCT FROM r.month AND u.runtime IS NOT DISTINCT FROM r.runtime
