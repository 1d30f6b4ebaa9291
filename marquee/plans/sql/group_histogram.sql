-- Forty equal-width bins of ln(1 + adjusted budget) per hit group over its own range, with the median.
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
), x AS (SELECT hit, ln(1 + budget_adjusted) AS x FROM ulab),
s AS (SELECT hit, min(x) AS lo, max(x) AS hi, median(x) AS med FROM x GROUP BY hit),
b AS (SELECT x.hit, CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((x.x - s.lo) / ((s.hi - s.lo) / 40)), 39) END AS bin
      FROM x JOIN s ON s.hit = x.hit),
c AS (SELECT hit, bin, count(*) AS n FROM b GROUP BY hit, bin)
SELECT CAST(s.hit AS INTEGER) AS hit, CAST(g.bin AS INTEGER) AS bin, s.lo + g.bin * ((s.hi - s.lo) / 40) AS lo,
    s.lo + (g.bin + 1) * ((s.hi - s.lo) / 40) AS hi, coalesce(c.n, 0) AS count, s.med AS median
FROM s CROSS JOIN range(0, 40) g(bin) LEFT JOIN c ON c.hit = s.hit AND c.bin = g.bin
