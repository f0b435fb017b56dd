WITH w AS (SELECT *, row_number() OVER (PARTITION BY Model ORDER BY delta, wait, pta, instance, vessel) - 1 AS i,
                  count(*) OVER (PARTITION BY Model) AS n FROM vessel_waits WHERE wait IS NOT NULL),
b AS (SELECT *, CAST(CASE WHEN n = 1 THEN 0 ELSE greatest(0, CAST(ceil(i * 10.0 / (n - 1)) AS BIGINT) - 1) END AS INTEGER) AS bin FROM w)
SELECT Model, bin, count(*) AS n, min(delta) AS delta_min, max(delta) AS delta_max, avg(delta) AS delta_mean, avg(wait) AS wait_mean,
       median(wait) AS wait_median, avg(pta) AS pta_mean,
       '[' || printf('%.4f', min(delta)) || ', ' || printf('%.4f', max(delta)) || ']' AS label
FROM b GROUP BY 1, 2
