WITH u AS (
  SELECT 'agent' AS dimension, ARRIVED_AGENT_NAME AS value, count(*) AS calls FROM port_calls WHERE ARRIVED_AGENT_NAME IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'port', DUE_LAST_PORT, count(*) FROM port_calls WHERE DUE_LAST_PORT IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'ship_type', ARRIVED_SHIP_TYPE, count(*) FROM port_calls WHERE ARRIVED_SHIP_TYPE IS NOT NULL GROUP BY 2)
SELECT dimension, value, calls, CAST(row_number() OVER (PARTITION BY dimension ORDER BY calls DESC, value COLLATE "binary" ASC) AS INTEGER) AS rank FROM u
