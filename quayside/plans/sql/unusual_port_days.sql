-- Two predictors: slopes from their 2 x 2 covariance; the 3 x 3 residual covariance is inverted by cofactors.
WITH daily AS (
    SELECT CAST(ARRIVED_ARRIVAL_TIME AS DATE) AS day, count(*) AS calls, avg(ARRIVAL_DELAY) AS mean_delay,
           avg(DEPARTED_SERVICE_TIME) AS mean_service
    FROM port_calls WHERE ARRIVED_ARRIVAL_TIME IS NOT NULL GROUP BY 1
), used AS (
    SELECT d.*, CAST(date_trunc('month', d.day) AS DATE) AS month, p.calls AS u, p.mean_delay AS v
    FROM daily d JOIN daily p ON d.day = p.day + 1 WHERE d.mean_service IS NOT NULL
), history AS (
    SELECT m.month AS target, h.* FROM (SELECT DISTINCT month FROM used) m
    JOIN used h ON h.month < m.month AND h.month >= m.month - INTERVAL 12 MONTH
), long AS (
    SELECT target, day, u, v, unnest([1, 2, 3]) AS k, unnest([calls, mean_delay, mean_service]) AS z FROM history
), moments AS (
    SELECT target, k, count(*) AS n, avg(z) AS mz, avg(u) AS mu, avg(v) AS mv, var_pop(u) AS uu, var_pop(v) AS vv,
           covar_pop(u, v) AS uv, covar_pop(z, u) AS zu, covar_pop(z, v) AS zv
    FROM long GROUP BY ALL
), fits AS (
    SELECT target, k, n, mz, mu, mv, (zu * vv - zv * uv) / nullif(uu * vv - uv * uv, 0) AS bu,
           (zv * uu - zu * uv) / nullif(uu * vv - uv * uv, 0) AS bv
    FROM moments WHERE n >= 30
), rests AS (
    SELECT target, day, max(z - mz - bu * (u - mu) - bv * (v - mv)) FILTER (k = 1) AS r1,
           max(z - mz - bu * (u - mu) - bv * (v - mv)) FILTER (k = 2) AS r2,
           max(z - mz - bu * (u - mu) - bv * (v - mv)) FILTER (k = 3) AS r3
    FROM long JOIN fits USING (target, k) GROUP BY ALL
), s AS (
    SELECT target, var_pop(r1) AS a, covar_pop(r1, r2) AS b, covar_pop(r1, r3) AS c, var_pop(r2) AS d,
           covar_pop(r2, r3) AS e, var_pop(r3) AS f
    FROM rests GROUP BY target
), now AS (
    SELECT day, calls, mean_delay, mean_service, month AS target,
           calls - x.mz - x.bu * (u - x.mu) - x.bv * (v - x.mv) AS p,
           mean_delay - y.mz - y.bu * (u - y.mu) - y.bv * (v - y.mv) AS q,
           mean_service - w.mz - w.bu * (u - w.mu) - w.bv * (v - w.mv) AS r
    FROM used JOIN fits x ON x.target = month AND x.k = 1 JOIN fits y ON y.target = month AND y.k = 2
    JOIN fits w ON w.target = month AND w.k = 3
), scored AS (
    SELECT now.*, (p * p * (d * f - e * e) + q * q * (a * f - c * c) + r * r * (a * d - b * b)
                   + 2 * p * q * (c * e - b * f) + 2 * p * r * (b * e - c * d) + 2 * q * r * (b * c - a * e))
                  / nullif(a * (d * f - e * e) - b * (b * f - c * e) + c * (b * e - c * d), 0) / 3 AS score
    FROM now JOIN s USING (target)
)
SELECT day, calls, mean_delay, mean_service, score, score <= 1 AS inside FROM scored
