SELECT call_id, DUE_SHIP_TYPE AS ship_type, DUE_AGENT_NAME AS agent_name,
       CAST(month(ARRIVED_ARRIVAL_TIME) AS INTEGER) AS arrival_month, CAST(ARRIVED_ARRIVAL_TIME AS DATE) AS arrival_day,
       CAST(hour(ARRIVED_ARRIVAL_TIME) AS INTEGER) AS arrival_hour, dayname(ARRIVED_ARRIVAL_TIME) AS arrival_weekday,
       CAST(date_trunc('month', ARRIVED_ARRIVAL_TIME) AS DATE) AS year_month,
       coalesce(DUE_SHIP_TYPE, 'nan') || '_' || coalesce(DUE_AGENT_NAME, 'nan') AS SHIPTYPE_AGENTNAME
FROM port_calls
WHERE minute(DUE_ETA) IN (0, 30) AND IN_PORT_IMO_NO IS NOT NULL AND NOT starts_with(IN_PORT_IMO_NO, 'TEMP') AND DUE_PASI = 'RCVD'
