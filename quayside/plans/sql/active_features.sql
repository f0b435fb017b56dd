WITH c AS (
  SELECT p.*, v.Length, v.Beam, v.GT FROM port_calls p LEFT JOIN vessel_dims v ON v.IMO = floor(v.IMO) AND CAST(CAST(v.IMO AS BIGINT) AS VARCHAR) = p.IN_PORT_IMO_NO
  WHERE p.ARRIVED_SHIP_TYPE = 'CONTAINER' AND v.Length IS NOT NULL AND v.Beam IS NOT NULL AND v.GT IS NOT NULL
    AND p.ARRIVED_AGENT_NAME IS NOT NULL AND p.DUE_LAST_PORT IS NOT NULL AND p.IN_PORT_IMO_NO IS NOT NULL
    AND p.DEPARTED_SERVICE_TIME BETWEEN 1 AND 36),
l AS (SELECT DUE_LAST_PORT,
        count(DISTINCT ARRIVED_SHIP_TYPE) + max(CASE WHEN ARRIVED_SHIP_TYPE IS NULL THEN 1 ELSE 0 END) AS t,
        count(DISTINCT ARRIVED_AGENT_NAME) + max(CASE WHEN ARRIVED_AGENT_NAME IS NULL THEN 1 ELSE 0 END) AS a,
        count(DISTINCT DUE_LAST_PORT) + max(CASE WHEN DUE_LAST_PORT IS NULL THEN 1 ELSE 0 END) AS p,
        count(DISTINCT IN_PORT_IMO_NO) + max(CASE WHEN IN_PORT_IMO_NO IS NULL THEN 1 ELSE 0 END) AS i FROM c GROUP BY 1)
SELECT DUE_LAST_PORT, f AS feature, lv IS NULL OR lv > 1 AS active, lv AS levels FROM (
  SELECT DUE_LAST_PORT, 'Length' AS f, CAST(NULL AS BIGINT) AS lv FROM l UNION ALL SELECT DUE_LAST_PORT, 'Beam', NULL FROM l
  UNION ALL SELECT DUE_LAST_PORT, 'GT', NULL FROM l UNION ALL SELECT DUE_LAST_PORT, 'ARRIVED_SHIP_TYPE', t FROM l
  UNION ALL SELECT DUE_LAST_PORT, 'ARRIVED_AGENT_NAME', a FROM l UNION ALL SELECT DUE_LAST_PORT, 'DUE_LAST_PORT', p FROM l
  UNION ALL SELECT DUE_LAST_PORT, 'IN_PORT_IMO_NO', i FROM l)
