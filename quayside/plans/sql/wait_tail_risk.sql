WITH w AS (SELECT Model, instance, wait FROM vessel_waits WHERE wait IS NOT NULL),
q AS (SELECT Model, instance, quantile_cont(wait, 0.75) AS v25, quantile_cont(wait, 0.5) AS v50,
             quantile_cont(wait, 0.25) AS v75, quantile_cont(wait, 0.05) AS v95 FROM w GROUP BY 1, 2)
SELECT w.Model, w.instance,
  round_even(any_value(v25) * 100, 0) / 100 AS var_25, round_even(avg(wait) FILTER (WHERE wait <= v25) * 100, 0) / 100 AS cvar_25,
  round_even(any_value(v50) * 100, 0) / 100 AS var_50, round_even(avg(wait) FILTER (WHERE wait <= v50) * 100, 0) / 100 AS cvar_50,
  round_even(any_value(v75) * 100, 0) / 100 AS var_75, round_even(avg(wait) FILTER (WHERE wait <= v75) * 100, 0) / 100 AS cvar_75,
  round_even(any_value(v95) * 100, 0) / 100 AS var_95, round_even(avg(wait) FILTER (WHERE wait <= v95) * 100, 0) / 100 AS cvar_95
FROM w JOIN q USING (Model, instance) GROUP BY 1, 2
