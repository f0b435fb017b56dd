WITH r AS (SELECT *, substr(source_file, 1, 3) AS p FROM feed_records),
arr AS (
  SELECT arg_min(source_file, (source_file, record_pos)) AS arrival_file, arg_min(record_pos, (source_file, record_pos)) AS arrival_pos,
         VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME,
         CASE WHEN regexp_full_match(ARRIVAL_TIME, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ARRIVAL_TIME, '%d/%m/%Y %H:%M') END AS ata
  FROM r WHERE p = 'c9a'
  GROUP BY VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME, ARRIVAL_TIME, ETA, LAST_PORT, PASI, IMO_NO, FLAG, ATD_TIME, LAST_BERTH),
inp AS (
  SELECT arg_min(source_file, (source_file, record_pos)) AS in_port_file, arg_min(record_pos, (source_file, record_pos)) AS in_port_pos,
         VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME, IMO_NO, FLAG,
         CASE WHEN regexp_full_match(ARRIVAL_TIME, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(ARRIVAL_TIME, '%Y/%m/%d %H:%M') END AS t
  FROM r WHERE p = '689'
  GROUP BY VESSEL_NAME, CALL_SIGN, SHIP_TYPE, AGENT_NAME, ARRIVAL_TIME, CURRENT_LOCATION, REMARK, ETA, LAST_PORT, PASI, IMO_NO, FLAG, ATD_TIME, LAST_BERTH),
pairs AS (
  SELECT a.arrival_file, a.arrival_pos, i.in_port_file, i.in_port_pos, i.t AS in_port_time, i.IMO_NO AS imo_no, i.FLAG AS flag
  FROM arr a JOIN inp i
    ON (a.SHIP_TYPE IS NULL OR a.SHIP_TYPE = i.SHIP_TYPE) AND (a.AGENT_NAME IS NULL OR a.AGENT_NAME = i.AGENT_NAME)
   AND (a.CALL_SIGN IS NULL OR a.CALL_SIGN = i.CALL_SIGN) AND (a.VESSEL_NAME IS NULL OR a.VESSEL_NAME = i.VESSEL_NAME)
   AND abs(date_diff('minute', i.t, a.ata)) <= 5
  WHERE a.ata IS NOT NULL AND i.t IS NOT NULL)
SELECT arrival_file, arrival_pos, arg_min(in_port_file, (in_port_file, in_port_pos)) AS in_port_file,
       arg_min(in_port_pos, (in_port_file, in_port_pos)) AS in_port_pos,
       arg_min({'v': in_port_time}, (in_port_file, in_port_pos)).v AS in_port_time, arg_min({'v': imo_no}, (in_port_file, in_port_pos)).v AS imo_no,
       arg_min({'v': flag}, (in_port_file, in_port_pos)).v AS flag
FROM pairs GROUP BY arrival_file, arrival_pos
