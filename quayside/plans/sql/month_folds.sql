WITH m AS (SELECT month, row_number() OVER (ORDER BY month) AS num
           FROM (SELECT DISTINCT CAST(date_trunc('month', DUE_ETA) AS DATE) AS month FROM port_calls WHERE DUE_ETA IS NOT NULL))
SELECT t.month AS test_month, r.month AS train_month, CAST(r.num - (t.num - 24) + 1 AS INTEGER) AS train_rank
FROM m t JOIN m r ON r.num BETWEEN t.num - 24 AND t.num - 1 WHERE t.num > 24
