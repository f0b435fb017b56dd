SELECT source_file, record_pos,
  CASE substr(source_file, 1, 3) WHEN 'c9a' THEN 'ARRIVED' WHEN '7cd' THEN 'DUE' WHEN '689' THEN 'IN_PORT' WHEN '024' THEN 'DEPARTED' END AS feed
FROM feed_records
