-- Mean over each film's leads of their smoothed capped ROI in strictly earlier films.
WITH films AS (
    SELECT DISTINCT ON (id) * FROM movies
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS rdate
    FROM films
), usable AS (
    SELECT * FROM parsed WHERE budget > 0 AND revenue > 0 AND rdate IS NOT NULL
), r AS (SELECT *, revenue / budget AS roi FROM usable),
cap AS (SELECT quantile_cont(roi, 0.99) AS c FROM r),
rc AS (SELECT r.*, CASE WHEN roi > c THEN c ELSE roi END AS roi_capped FROM r, cap), cast_src AS (
    SELECT DISTINCT ON (movie_id) movie_id, "cast" AS cell FROM credits
), cast_elems AS (
    SELECT movie_id, unnest(json_extract(cell, '$[*]')) AS e FROM cast_src WHERE json_valid(cell) AND json_type(cell) = 'ARRAY'
), castb AS (
    SELECT movie_id, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS person_id,
        coalesce(json_extract_string(e, '$.name'), '') AS name,
        coalesce(TRY_CAST(json_extract_string(e, '$.order') AS INTEGER), 999) AS cast_order
    FROM cast_elems WHERE json_type(e) = 'OBJECT'
), leads AS (
    SELECT c.movie_id, c.person_id, rc.rdate, rc.roi_capped FROM castb c JOIN rc ON rc.id = c.movie_id
    WHERE c.cast_order <= 2 AND c.person_id IS NOT NULL
), prior AS (SELECT coalesce(avg(roi_capped), 4.7) AS p FROM leads), valued AS (
    SELECT a.movie_id, (coalesce((SELECT sum(b.roi_capped) FROM leads b WHERE b.person_id = a.person_id AND b.rdate < a.rdate), 0)
        + 5 * (SELECT p FROM prior)) / ((SELECT count(*) FROM leads b WHERE b.person_id = a.person_id AND b.rdate < a.rdate) + 5) AS v
    FROM leads a
), per AS (SELECT movie_id, avg(v) AS v FROM valued GROUP BY movie_id)
SELECT rc.id, coalesce(per.v, (SELECT p FROM prior)) AS actor_hist_roi FROM rc LEFT JOIN per ON per.movie_id = rc.id
