SELECT Model, instance, count(*) AS n,
       round_even(avg(wait) * 100, 0) / 100 AS mean_wait, round_even(max(wait) * 100, 0) / 100 AS max_wait,
       round_even(quantile_cont(wait, 0.75) * 100, 0) / 100 AS p75_wait, round_even(stddev_pop(wait) * 100, 0) / 100 AS std_wait,
       round_even(avg(CASE WHEN wait > 0 THEN 1.0 ELSE 0.0 END) * 100, 0) / 100 AS share_wait,
       round_even(avg(CASE WHEN wait > 1 THEN 1.0 ELSE 0.0 END) * 100, 0) / 100 AS share_wait_1h
FROM vessel_waits WHERE wait IS NOT NULL GROUP BY Model, instance
