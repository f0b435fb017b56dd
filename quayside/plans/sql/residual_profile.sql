WITH e AS (SELECT DUE_LAST_PORT, ATA - PTA AS e FROM day_instances WHERE ATA - PTA IS NOT NULL),
m AS (SELECT DUE_LAST_PORT, count(*) AS n, avg(e) AS mu FROM e GROUP BY 1),
c AS (SELECT e.DUE_LAST_PORT, any_value(m.n) AS n, avg(power(e - m.mu, 2)) AS m2, avg(power(e - m.mu, 3)) AS m3, avg(power(e - m.mu, 4)) AS m4
      FROM e JOIN m ON e.DUE_LAST_PORT IS NOT DISTINCT FROM m.DUE_LAST_PORT GROUP BY 1),
g AS (SELECT DUE_LAST_PORT, n, CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS g1, CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS g2 FROM c)
SELECT e.DUE_LAST_PORT, count(*) AS n, median(e) AS mede, median(abs(e)) AS medae, sqrt(avg(e * e)) AS rmse,
  quantile_cont(abs(e), 0.9) AS p90ae, avg(CASE WHEN e < 0 THEN 1.0 ELSE 0.0 END) AS early_rate,
  avg(CASE WHEN e > 0 THEN 1.0 ELSE 0.0 END) AS late_rate, avg(e) AS mean, coalesce(stddev_samp(e), 0) AS std,
  coalesce(CASE WHEN any_value(g.n) > 2 THEN any_value(g.g1) * sqrt(any_value(g.n) * (any_value(g.n) - 1)) / (any_value(g.n) - 2) ELSE any_value(g.g1) END, 0) AS skew,
  coalesce(CASE WHEN any_value(g.n) > 3 THEN ((any_value(g.n) + 1) * any_value(g.g2) + 6) * (any_value(g.n) - 1) / ((any_value(g.n) - 2) * (any_value(g.n) - 3)) ELSE any_value(g.g2) END, 0) AS kurtosis,
  quantile_cont(e, 0.25) AS q25, median(e) AS q50, quantile_cont(e, 0.75) AS q75
FROM e JOIN g ON e.DUE_LAST_PORT IS NOT DISTINCT FROM g.DUE_LAST_PORT GROUP BY e.DUE_LAST_PORT
