WITH r AS (SELECT *, substr(source_file, 1, 3) AS p FROM feed_records),
arr AS (
  SELECT arg_min(source_file, (source_file, record_pos)) AS arrival_file, arg_min(record_pos, (source_file, record_pos)) AS arrival_pos,
         VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME,
         CASE WHEN regexp_full_match(ARRIVAL_TIME, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ARRIVAL_TIME, '%d/%m/%Y %H:%M') END AS ata
  FROM r WHERE p = 'c9a'
  GROUP BY VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME, ARRIVAL_TIME, ETA, LAST_PORT, PASI, IMO_NO, FLAG, ATD_TIME, LAST_BERTH),
due AS (
  SELECT arg_min(source_file, (source_file, record_pos)) AS due_file, arg_min(record_pos, (source_file, record_pos)) AS due_pos,
         VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME, LAST_PORT, PASI,
         CASE WHEN regexp_full_match(ETA, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(ETA, '%Y/%m/%d %H:%M') END AS eta
  FROM r WHERE p = '7cd'
  GROUP BY VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME, ARRIVAL_TIME, CURRENT_LOCATION, REMARK, ETA, LAST_PORT, PASI, IMO_NO, FLAG, ATD_TIME, LAST_BERTH),
pairs AS (
  SELECT a.arrival_file, a.arrival_pos, d.due_file, d.due_pos, a.ata, d.eta,
         date_diff('minute', d.eta, a.ata) / 60.0 AS delay_hours, d.LAST_PORT AS last_port, d.PASI AS pasi
  FROM arr a JOIN due d
    ON (a.SHIP_TYPE IS NULL OR a.SHIP_TYPE = d.SHIP_TYPE) AND (a.AGENT_NAME IS NULL OR a.AGENT_NAME = d.AGENT_NAME)
   AND (a.CALL_SIGN IS NULL OR a.CALL_SIGN = d.CALL_SIGN) AND (a.VESSEL_NAME IS NULL OR a.VESSEL_NAME = d.VESSEL_NAME)
   AND date_diff('minute', d.eta, a.ata) BETWEEN -1440 AND 1440
  WHERE a.ata IS NOT NULL AND d.eta IS NOT NULL),
told AS (
  SELECT arrival_file, arrival_pos, count(DISTINCT eta) > 1 AS revised, arg_min(delay_hours, (due_file, due_pos)) AS f,
         arg_max(delay_hours, (due_file, due_pos)) AS l, min(delay_hours) AS k,
         arg_min({'v': last_port}, (delay_hours, due_file, due_pos)).v AS last_port
  FROM pairs GROUP BY arrival_file, arrival_pos)
SELECT last_port, count(*) AS arrivals, count(*) FILTER (revised) AS revised, avg(abs(f)) AS first_mae, avg(abs(l)) AS last_mae,
       avg(abs(k)) AS kept_mae, avg(f) AS first_bias, avg(l) AS last_bias, avg(k) AS kept_bias
FROM told GROUP BY last_port
