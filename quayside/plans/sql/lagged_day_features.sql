SELECT a.call_id,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 1), 0) AS past_1day_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 1), 0) AS past_1day_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 2), 0) AS past_2day_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 2), 0) AS past_2day_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 3), 0) AS past_3day_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 3), 0) AS past_3day_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 4), 0) AS past_4day_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 4), 0) AS past_4day_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 5), 0) AS past_5day_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 5), 0) AS past_5day_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 1 AND hour(b.ARRIVED_ARRIVAL_TIME) = hour(a.ARRIVED_ARRIVAL_TIME)), 0) AS past_1day_same_hour_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 1 AND hour(b.ARRIVED_ARRIVAL_TIME) = hour(a.ARRIVED_ARRIVAL_TIME)), 0) AS past_1day_same_hour_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 2 AND hour(b.ARRIVED_ARRIVAL_TIME) = hour(a.ARRIVED_ARRIVAL_TIME)), 0) AS past_2day_same_hour_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 2 AND hour(b.ARRIVED_ARRIVAL_TIME) = hour(a.ARRIVED_ARRIVAL_TIME)), 0) AS past_2day_same_hour_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 3 AND hour(b.ARRIVED_ARRIVAL_TIME) = hour(a.ARRIVED_ARRIVAL_TIME)), 0) AS past_3day_same_hour_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 3 AND hour(b.ARRIVED_ARRIVAL_TIME) = hour(a.ARRIVED_ARRIVAL_TIME)), 0) AS past_3day_same_hour_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 4 AND hour(b.ARRIVED_ARRIVAL_TIME) = hour(a.ARRIVED_ARRIVAL_TIME)), 0) AS past_4day_same_hour_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 4 AND hour(b.ARRIVED_ARRIVAL_TIME) = hour(a.ARRIVED_ARRIVAL_TIME)), 0) AS past_4day_same_hour_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 5 AND hour(b.ARRIVED_ARRIVAL_TIME) = hour(a.ARRIVED_ARRIVAL_TIME)), 0) AS past_5day_same_hour_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) - 5 AND hour(b.ARRIVED_ARRIVAL_TIME) = hour(a.ARRIVED_ARRIVAL_TIME)), 0) AS past_5day_same_hour_median
FROM port_calls a
