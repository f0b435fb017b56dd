WITH r AS (
  SELECT *, CASE substr(source_file, 1, 3) WHEN 'c9a' THEN 'ARRIVED' WHEN '7cd' THEN 'DUE' WHEN '689' THEN 'IN_PORT' WHEN '024' THEN 'DEPARTED' END AS feed
  FROM feed_records),
s AS (
  SELECT feed, VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME, ARRIVAL_TIME,
         CASE WHEN feed = 'ARRIVED' THEN NULL ELSE CURRENT_LOCATION END AS CURRENT_LOCATION,
         CASE WHEN feed = 'ARRIVED' THEN NULL ELSE REMARK END AS REMARK,
         ETA, LAST_PORT, PASI, IMO_NO, FLAG, ATD_TIME, LAST_BERTH, source_file, record_pos
  FROM r WHERE feed IS NOT NULL)
SELECT feed, VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME, ARRIVAL_TIME, CURRENT_LOCATION, REMARK, ETA, LAST_PORT, PASI,
       IMO_NO, FLAG, ATD_TIME, LAST_BERTH,
       arg_min(source_file, (source_file, record_pos)) AS first_file, arg_min(record_pos, (source_file, record_pos)) AS first_pos,
       count(*) AS copies
FROM s GROUP BY ALL
