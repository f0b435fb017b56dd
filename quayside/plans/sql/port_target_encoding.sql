WITH c AS (SELECT *, CAST(date_trunc('month', DUE_ETA) AS DATE) AS m FROM port_calls),
mo AS (SELECT m, row_number() OVER (ORDER BY m) AS num FROM (SELECT DISTINCT m FROM c WHERE m IS NOT NULL)),
f AS (SELECT t.m AS test_month, r.m AS train_month FROM mo t JOIN mo r ON r.num BETWEEN t.num - 12 AND t.num - 1 WHERE t.num > 12),
s AS (SELECT f.test_month, c.DUE_LAST_PORT, avg(ARRIVAL_DELAY) AS mean, coalesce(stddev_samp(ARRIVAL_DELAY), 0) AS std,
             median(ARRIVAL_DELAY) AS med, count(ARRIVAL_DELAY) AS cnt
      FROM f JOIN c ON c.m = f.train_month WHERE c.DUE_LAST_PORT IS NOT NULL GROUP BY 1, 2)
SELECT c.m AS test_month, c.call_id, s.mean AS arrival_delay_mean, s.std AS arrival_delay_std, s.med AS arrival_delay_median,
       s.cnt AS arrival_delay_count
FROM c JOIN (SELECT DISTINCT test_month FROM f) tm ON tm.test_month = c.m
LEFT JOIN s ON s.test_month = c.m AND s.DUE_LAST_PORT = c.DUE_LAST_PORT
