WITH d AS (SELECT *, CAST(DUE_ETA AS DATE) AS day FROM day_instances),
o AS (SELECT day, min(least(ARRIVED_ARRIVAL_TIME, DUE_ETA)) AS origin FROM d GROUP BY day HAVING count(*) >= 6),
h AS (SELECT d.day, d.seq, date_diff('microsecond', o.origin, d.ARRIVED_ARRIVAL_TIME) / 3.6e9 AS ata_h,
             round_even(date_diff('microsecond', o.origin, d.DUE_ETA) / 3.6e9 * 100, 0) / 100 AS eta_h, pred_delay, DEPARTED_SERVICE_TIME
      FROM d JOIN o USING (day))
SELECT day, seq, round_even(ata_h * 100, 0) / 100 AS ATA_h, eta_h AS ETA_h, round_even((eta_h + pred_delay) * 100, 0) / 100 AS PTA_h,
       round_even(DEPARTED_SERVICE_TIME * 100, 0) / 100 AS s_h
FROM h
