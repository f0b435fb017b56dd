SELECT call_id, row_number() OVER (ORDER BY DUE_ETA ASC NULLS LAST, call_id ASC) - 1 AS position FROM port_calls
