SELECT DUE_LAST_PORT, avg(ARRIVAL_DELAY) AS centre, greatest(coalesce(stddev_pop(ARRIVAL_DELAY), 0), 0.0) AS radius,
       count(ARRIVAL_DELAY) AS n
FROM port_calls WHERE DUE_LAST_PORT IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL GROUP BY DUE_LAST_PORT
