WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instance_day ORDER BY ETA, seq) AS r FROM day_instances) WHERE r <= 8),
b AS (
  SELECT instance_day, 'ETA' AS basis, seq, ETA AS arr, ATA, row_number() OVER (PARTITION BY instance_day ORDER BY ETA, seq) - 1 AS i FROM v
  UNION ALL
  SELECT instance_day, 'PTA', seq, PTA, ATA, row_number() OVER (PARTITION BY instance_day ORDER BY PTA, seq) - 1 FROM v),
q AS (SELECT *, CAST(i % 3 AS INTEGER) AS berth, CAST(i // 3 AS INTEGER) AS position FROM b)
SELECT instance_day, basis, seq, berth, position,
  position * 12.0 + max(arr - position * 12.0) OVER (PARTITION BY instance_day, basis, berth ORDER BY position ROWS UNBOUNDED PRECEDING) - arr AS planned_wait,
  position * 12.0 + max(ATA - position * 12.0) OVER (PARTITION BY instance_day, basis, berth ORDER BY position ROWS UNBOUNDED PRECEDING) - ATA AS actual_wait
FROM q
