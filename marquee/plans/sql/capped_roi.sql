-- Return on budget of usable films, capped at the interpolated 99th percentile.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), r AS (SELECT id, revenue / budget AS roi FROM usable),
cap AS (SELECT quantile_cont(roi, 0.99) AS c FROM r)
SELECT id, roi, CASE WHEN roi > (SELECT c FROM cap) THEN (SELECT c FROM cap) ELSE roi END AS roi_capped FROM r
