WITH r AS (
    SELECT *, substr(source_file, 1, 3) AS feed,
        CASE WHEN feed IN ('c9a', '689') THEN ARRIVAL_TIME WHEN feed = '7cd' THEN ETA WHEN feed = '024' THEN ATD_TIME END AS said
    FROM feed_records
), timed AS (
    SELECT *, CAST(CASE
        WHEN feed IN ('c9a', '024') AND regexp_full_match(said, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(said, '%d/%m/%Y %H:%M')
        WHEN feed IN ('7cd', '689') AND regexp_full_match(said, '\d{4}/\d{2}/\d{2} \d{2}:\d{2}') THEN try_strptime(said, '%Y/%m/%d %H:%M')
        END AS TIMESTAMP) AS t
    FROM r
), moves AS (
    SELECT CALL_SIGN, max(t) FILTER (feed IN ('c9a', '689')) AS last_arrival, max(t) FILTER (feed = '024') AS last_departure
    FROM timed WHERE t IS NOT NULL AND CALL_SIGN IS NOT NULL GROUP BY CALL_SIGN
), due AS (
    SELECT CALL_SIGN, t AS eta, LAST_PORT FROM timed WHERE feed = '7cd' AND t IS NOT NULL AND CALL_SIGN IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CALL_SIGN ORDER BY source_file DESC, record_pos DESC, t DESC, LAST_PORT DESC NULLS LAST) = 1
), ahead AS (
    SELECT due.* FROM due JOIN moves USING (CALL_SIGN)
    WHERE (last_arrival IS NULL OR eta > last_arrival) AND (last_departure IS NULL OR eta > last_departure)
)
SELECT CALL_SIGN, last_arrival IS NOT NULL AND (last_departure IS NULL OR last_departure <= last_arrival) AS in_port,
       last_arrival, last_departure, eta AS next_eta, LAST_PORT AS next_from
FROM moves LEFT JOIN ahead USING (CALL_SIGN)
