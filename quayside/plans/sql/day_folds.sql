WITH d AS (SELECT CAST(ARRIVED_ARRIVAL_TIME AS DATE) AS day, count(*) AS c FROM port_calls WHERE ARRIVED_ARRIVAL_TIME IS NOT NULL GROUP BY 1)
SELECT a.day AS test_start, 728 AS train_days,
       CAST((SELECT count(*) FROM d b WHERE b.day BETWEEN a.day AND a.day + 7) AS INTEGER) AS test_days_present,
       (SELECT sum(c) FROM d b WHERE b.day BETWEEN a.day - 728 AND a.day - 1) AS train_calls,
       (SELECT sum(c) FROM d b WHERE b.day BETWEEN a.day AND a.day + 7) AS test_calls
FROM d a
WHERE (SELECT count(*) FROM d b WHERE b.day BETWEEN a.day - 728 AND a.day - 1) = 728
  AND (SELECT count(*) FROM d b WHERE b.day BETWEEN a.day AND a.day + 7) >= 7
