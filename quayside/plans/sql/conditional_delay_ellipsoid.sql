WITH d AS (SELECT DUE_LAST_PORT, ARRIVAL_DELAY AS y, pred_delay AS x FROM day_instances WHERE ARRIVAL_DELAY IS NOT NULL AND pred_delay IS NOT NULL),
c AS (SELECT DUE_LAST_PORT, count(*) AS n, CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) ELSE 0 END AS slope,
             avg(y) AS my, avg(x) AS mx FROM d GROUP BY 1),
f AS (SELECT DUE_LAST_PORT, n, my - slope * mx AS intercept, slope FROM c)
SELECT f.DUE_LAST_PORT, f.n, f.intercept, f.slope, coalesce(stddev_pop(d.y - f.intercept - f.slope * d.x), 0) AS radius
FROM f JOIN d ON f.DUE_LAST_PORT IS NOT DISTINCT FROM d.DUE_LAST_PORT GROUP BY f.DUE_LAST_PORT, f.n, f.intercept, f.slope
