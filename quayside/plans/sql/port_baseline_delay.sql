WITH c AS (
  SELECT p.call_id, p.DUE_LAST_PORT, p.ARRIVAL_DELAY, CAST(date_trunc('month', p.DUE_ETA) AS DATE) AS m
  FROM port_calls p LEFT JOIN vessel_dims v ON v.IMO = floor(v.IMO) AND CAST(CAST(v.IMO AS BIGINT) AS VARCHAR) = p.IN_PORT_IMO_NO
  WHERE p.ARRIVED_SHIP_TYPE = 'CONTAINER' AND v.Length IS NOT NULL AND v.Beam IS NOT NULL AND v.GT IS NOT NULL
    AND p.ARRIVED_AGENT_NAME IS NOT NULL AND p.DUE_LAST_PORT IS NOT NULL AND p.IN_PORT_IMO_NO IS NOT NULL
    AND p.DEPARTED_SERVICE_TIME BETWEEN 1 AND 36),
mo AS (SELECT m, row_number() OVER (ORDER BY m) AS num FROM (SELECT DISTINCT m FROM c WHERE m IS NOT NULL)),
f AS (SELECT t.m AS test_month, r.m AS train_month FROM mo t JOIN mo r ON r.num BETWEEN t.num - 24 AND t.num - 1 WHERE t.num > 24),
tr AS (SELECT f.test_month, c.DUE_LAST_PORT, c.ARRIVAL_DELAY FROM f JOIN c ON c.m = f.train_month WHERE c.ARRIVAL_DELAY IS NOT NULL),
fit AS (SELECT test_month, DUE_LAST_PORT, greatest(median(ARRIVAL_DELAY), 0) AS intercept, count(*) AS n_train FROM tr GROUP BY 1, 2),
sig AS (SELECT fit.test_month, fit.DUE_LAST_PORT, avg(abs(tr.ARRIVAL_DELAY - fit.intercept)) AS sigma FROM fit JOIN tr USING (test_month, DUE_LAST_PORT) GROUP BY 1, 2),
nt AS (SELECT m AS test_month, DUE_LAST_PORT, count(*) AS n_test FROM c GROUP BY 1, 2)
SELECT fit.test_month, fit.DUE_LAST_PORT, fit.intercept, sig.sigma, fit.n_train, coalesce(nt.n_test, 0) AS n_test
FROM fit JOIN sig USING (test_month, DUE_LAST_PORT) LEFT JOIN nt USING (test_month, DUE_LAST_PORT)
