SELECT DUE_LAST_PORT,
       coalesce(avg(ARRIVAL_DELAY), 0) AS arrival_delay_mean,
       coalesce(stddev_samp(ARRIVAL_DELAY), 0) AS arrival_delay_std,
       coalesce(median(ARRIVAL_DELAY), 0) AS arrival_delay_median,
       count(ARRIVAL_DELAY) AS arrival_delay_count
FROM port_calls WHERE DUE_LAST_PORT IS NOT NULL GROUP BY DUE_LAST_PORT
