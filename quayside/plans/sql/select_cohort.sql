SELECT c.call_id, c.IN_PORT_IMO_NO, v.Length, v.Beam, v.GT, v.Year, c.ARRIVED_AGENT_NAME, c.DUE_LAST_PORT, c.DUE_ETA,
       c.ARRIVAL_DELAY, c.DEPARTED_SERVICE_TIME
FROM port_calls c
LEFT JOIN vessel_dims v ON v.IMO = floor(v.IMO) AND CAST(CAST(v.IMO AS BIGINT) AS VARCHAR) = c.IN_PORT_IMO_NO
WHERE c.ARRIVED_SHIP_TYPE = 'CONTAINER' AND v.Length IS NOT NULL AND v.Beam IS NOT NULL AND v.GT IS NOT NULL
  AND c.ARRIVED_AGENT_NAME IS NOT NULL AND c.DUE_LAST_PORT IS NOT NULL AND c.IN_PORT_IMO_NO IS NOT NULL
  AND c.DEPARTED_SERVICE_TIME BETWEEN 1 AND 36
