WITH w AS (SELECT * FROM vessel_waits WHERE wait IS NOT NULL),
t AS (SELECT Model, quantile_cont(delta, 1.0 / 3) AS t1, quantile_cont(delta, 2.0 / 3) AS t2 FROM w GROUP BY 1),
l AS (SELECT w.*, CASE WHEN delta <= t1 THEN 'Low' WHEN delta <= t2 THEN 'Mid' ELSE 'High' END AS level FROM w JOIN t USING (Model))
SELECT Model, level, count(*) AS n, min(delta) AS delta_min, max(delta) AS delta_max, avg(delta) AS delta_mean,
       avg(wait) AS wait_mean, median(wait) AS wait_median, avg(pta) AS pta_mean
FROM l GROUP BY 1, 2
