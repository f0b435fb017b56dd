WITH r AS (SELECT *, substr(source_file, 1, 3) AS p FROM feed_records),
arr AS (
  SELECT arg_min(source_file, (source_file, record_pos)) AS arrival_file, arg_min(record_pos, (source_file, record_pos)) AS arrival_pos,
         VESSEL_NAME, CALL_SIGN,
         CASE WHEN regexp_full_match(ARRIVAL_TIME, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ARRIVAL_TIME, '%d/%m/%Y %H:%M') END AS ata
  FROM r WHERE p = 'c9a'
  GROUP BY VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME, ARRIVAL_TIME, ETA, LAST_PORT, PASI, IMO_NO, FLAG, ATD_TIME, LAST_BERTH),
dep AS (
  SELECT arg_min(source_file, (source_file, record_pos)) AS departure_file, arg_min(record_pos, (source_file, record_pos)) AS departure_pos,
         VESSEL_NAME, CALL_SIGN, LAST_BERTH,
         CASE WHEN regexp_full_match(ATD_TIME, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ATD_TIME, '%d/%m/%Y %H:%M') END AS atd
  FROM r WHERE p = '024'
  GROUP BY VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME, ARRIVAL_TIME, CURRENT_LOCATION, REMARK, ETA, LAST_PORT, PASI, IMO_NO, FLAG, ATD_TIME, LAST_BERTH),
pairs AS (
  SELECT a.arrival_file, a.arrival_pos, a.ata, d.departure_file, d.departure_pos, d.atd, d.LAST_BERTH AS last_berth
  FROM arr a JOIN dep d
    ON (a.CALL_SIGN IS NULL OR a.CALL_SIGN = d.CALL_SIGN) AND (a.VESSEL_NAME IS NULL OR a.VESSEL_NAME = d.VESSEL_NAME) AND d.atd > a.ata
  WHERE a.ata IS NOT NULL AND d.atd IS NOT NULL)
SELECT arrival_file, arrival_pos, arg_min(departure_file, (atd, departure_file, departure_pos)) AS departure_file,
       arg_min(departure_pos, (atd, departure_file, departure_pos)) AS departure_pos, min(atd) AS atd,
       date_diff('minute', any_value(ata), min(atd)) / 60.0 AS service_hours,
       arg_min({'v': last_berth}, (atd, departure_file, departure_pos)).v AS last_berth
FROM pairs GROUP BY arrival_file, arrival_pos
