WITH v AS (SELECT ARRIVAL_DELAY AS d FROM port_calls WHERE ARRIVAL_DELAY IS NOT NULL),
bins AS (SELECT range::INTEGER AS bin FROM range(48)),
c AS (SELECT LEAST(CAST(floor(d + 24) AS INTEGER), 47) AS bin, count(*) AS n FROM v WHERE d BETWEEN -24 AND 24 GROUP BY 1),
s AS (SELECT 100.0 * count(*) FILTER (WHERE d >= 0) / count(*) AS share FROM v)
SELECT bins.bin, -24.0 + bins.bin AS lower, -23.0 + bins.bin AS upper, coalesce(c.n, 0) AS count, s.share AS share_nonneg
FROM bins LEFT JOIN c USING (bin) CROSS JOIN s
