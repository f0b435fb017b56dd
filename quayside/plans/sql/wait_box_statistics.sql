WITH w AS (SELECT Model, wait FROM vessel_waits WHERE wait IS NOT NULL),
q AS (SELECT Model, count(*) AS n, quantile_cont(wait, 0.25) AS q1, median(wait) AS median, quantile_cont(wait, 0.75) AS q3 FROM w GROUP BY 1),
f AS (SELECT *, q3 - q1 AS iqr FROM q),
wh AS (SELECT w.Model, min(wait) FILTER (WHERE wait >= q1 - 1.5 * iqr) AS whisker_low, max(wait) FILTER (WHERE wait <= q3 + 1.5 * iqr) AS whisker_high
       FROM w JOIN f USING (Model) GROUP BY 1)
SELECT f.Model, f.n, f.q1, f.median, f.q3, wh.whisker_low, wh.whisker_high,
       (SELECT count(*) FROM w WHERE w.Model = f.Model AND (w.wait < wh.whisker_low OR w.wait > wh.whisker_high)) AS n_outliers
FROM f JOIN wh USING (Model)
