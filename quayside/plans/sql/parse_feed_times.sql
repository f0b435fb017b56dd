WITH r AS (SELECT *, CASE substr(source_file, 1, 3) WHEN 'c9a' THEN 'ARRIVED' WHEN '7cd' THEN 'DUE' WHEN '689' THEN 'IN_PORT' WHEN '024' THEN 'DEPARTED' END AS feed FROM feed_records)
SELECT source_file, record_pos, feed,
  CAST(CASE feed
    WHEN 'ARRIVED' THEN CASE WHEN regexp_full_match(ARRIVAL_TIME, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ARRIVAL_TIME, '%d/%m/%Y %H:%M') END
    WHEN 'DUE' THEN CASE WHEN regexp_full_match(ETA, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(ETA, '%Y/%m/%d %H:%M') END
    WHEN 'IN_PORT' THEN CASE WHEN regexp_full_match(ARRIVAL_TIME, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(ARRIVAL_TIME, '%Y/%m/%d %H:%M') END
    WHEN 'DEPARTED' THEN CASE WHEN regexp_full_match(ATD_TIME, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(ATD_TIME, '%d/%m/%Y %H:%M') END
  END AS TIMESTAMP) AS event_time
FROM r WHERE feed IS NOT NULL
