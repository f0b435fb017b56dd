WITH e AS (SELECT CAST(date_trunc('month', instance_day) AS DATE) AS m, DUE_LAST_PORT, abs(ATA - PTA) AS e FROM day_instances WHERE ATA - PTA IS NOT NULL),
t AS (SELECT DISTINCT CAST(date_trunc('month', instance_day) AS DATE) AS month FROM day_instances),
h AS (SELECT t.month, e.DUE_LAST_PORT, avg(e.e) AS delta, count(*) AS n FROM t JOIN e ON e.m >= t.month - INTERVAL 12 MONTH AND e.m < t.month
      WHERE e.DUE_LAST_PORT IS NOT NULL GROUP BY 1, 2)
SELECT d.instance_day, d.seq, d.DUE_LAST_PORT, coalesce(h.delta, 0) AS delta, coalesce(h.n, 0) AS n_history
FROM day_instances d LEFT JOIN h ON h.month = CAST(date_trunc('month', d.instance_day) AS DATE) AND h.DUE_LAST_PORT = d.DUE_LAST_PORT
