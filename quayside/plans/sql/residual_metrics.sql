WITH e AS (SELECT DUE_LAST_PORT, ATA - PTA AS e FROM day_instances WHERE ATA - PTA IS NOT NULL),
m AS (SELECT DUE_LAST_PORT, median(e) AS med FROM e GROUP BY 1)
SELECT e.DUE_LAST_PORT, count(*) AS n, avg(e) AS bias, median(abs(e)) AS medae, sqrt(avg(e * e)) AS rmse,
       quantile_cont(abs(e), 0.9) AS p90ae, avg(CASE WHEN e < 0 THEN 1.0 ELSE 0.0 END) AS early_rate,
       1.4826 * median(abs(e - m.med)) AS mad_scaled
FROM e JOIN m ON e.DUE_LAST_PORT IS NOT DISTINCT FROM m.DUE_LAST_PORT GROUP BY e.DUE_LAST_PORT
