WITH e AS (SELECT CAST(date_trunc('month', instance_day) AS DATE) AS m, DUE_LAST_PORT, ATA - PTA AS e FROM day_instances WHERE ATA - PTA IS NOT NULL),
t AS (SELECT DISTINCT CAST(date_trunc('month', instance_day) AS DATE) AS month FROM day_instances)
SELECT t.month, e.DUE_LAST_PORT, avg(e.e) AS signed_delta, stddev_pop(e.e) AS spread, count(*) AS n_history
FROM t JOIN e ON e.m >= t.month - INTERVAL 12 MONTH AND e.m < t.month
GROUP BY t.month, e.DUE_LAST_PORT
