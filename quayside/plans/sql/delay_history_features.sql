SELECT a.call_id,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) AND b.ARRIVED_ARRIVAL_TIME < a.ARRIVED_ARRIVAL_TIME), 0) AS currentday_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE CAST(b.ARRIVED_ARRIVAL_TIME AS DATE) = CAST(a.ARRIVED_ARRIVAL_TIME AS DATE) AND b.ARRIVED_ARRIVAL_TIME < a.ARRIVED_ARRIVAL_TIME), 0) AS currentday_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE b.ARRIVED_ARRIVAL_TIME >= a.ARRIVED_ARRIVAL_TIME - INTERVAL 1 HOUR AND b.ARRIVED_ARRIVAL_TIME < a.ARRIVED_ARRIVAL_TIME), 0) AS past_1hour_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE b.ARRIVED_ARRIVAL_TIME >= a.ARRIVED_ARRIVAL_TIME - INTERVAL 1 HOUR AND b.ARRIVED_ARRIVAL_TIME < a.ARRIVED_ARRIVAL_TIME), 0) AS past_1hour_median,
  coalesce((SELECT avg(b.ARRIVAL_DELAY) FROM port_calls b WHERE b.ARRIVED_ARRIVAL_TIME >= a.ARRIVED_ARRIVAL_TIME - INTERVAL 2 HOUR AND b.ARRIVED_ARRIVAL_TIME < a.ARRIVED_ARRIVAL_TIME), 0) AS past_2hour_mean,
  coalesce((SELECT median(b.ARRIVAL_DELAY) FROM port_calls b WHERE b.ARRIVED_ARRIVAL_TIME >= a.ARRIVED_ARRIVAL_TIME - INTERVAL 2 HOUR AND b.ARRIVED_ARRIVAL_TIME < a.ARRIVED_ARRIVAL_TIME), 0) AS past_2hour_median
FROM port_calls a
