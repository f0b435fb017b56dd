-- Overlapping stays are merged into busy spells first; months are cut afterwards.
WITH stays AS (
    SELECT DISTINCT DEPARTED_LAST_BERTH AS berth, ARRIVED_ARRIVAL_TIME AS a, DEPARTED_ATD_TIME AS b
    FROM port_calls WHERE DEPARTED_LAST_BERTH IS NOT NULL AND DEPARTED_ATD_TIME > ARRIVED_ARRIVAL_TIME
), marked AS (
    SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY berth ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   THEN 0 ELSE 1 END AS fresh FROM stays
), numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY berth ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS spell FROM marked
), spells AS (
    SELECT berth, spell, min(a) AS a, max(b) AS b FROM numbered GROUP BY ALL
), idle AS (
    SELECT berth, lag(b, 1, TIMESTAMP '1900-01-01') OVER w AS a, a AS b FROM spells WINDOW w AS (PARTITION BY berth ORDER BY a)
    UNION ALL SELECT berth, max(b), TIMESTAMP '2200-01-01' FROM spells GROUP BY berth
), months AS (
    SELECT berth, CAST(unnest(generate_series(date_trunc('month', min(a)), date_trunc('month', max(b)), INTERVAL 1 MONTH)) AS TIMESTAMP) AS m
    FROM spells GROUP BY berth
), cut AS (
    SELECT berth, m,
           greatest(epoch_us(least(b, m + INTERVAL 1 MONTH)) - epoch_us(greatest(a, m)), 0) / 3.6e9 AS h,
           (epoch_us(m + INTERVAL 1 MONTH) - epoch_us(m)) / 3.6e9 AS whole
    FROM months LEFT JOIN idle USING (berth)
)
SELECT berth, CAST(m AS DATE) AS month, any_value(whole) - sum(h) AS busy_hours,
       (any_value(whole) - sum(h)) / any_value(whole) AS utilisation, max(h) AS longest_idle_hours
FROM cut GROUP BY berth, m
