SELECT CAST(date_trunc('month', instance_day) AS DATE) AS month, count(*) AS n, avg(abs(ARRIVAL_DELAY - pred_delay)) AS mae,
       sqrt(avg((ARRIVAL_DELAY - pred_delay) ^ 2)) AS rmse,
       CASE WHEN var_pop(ARRIVAL_DELAY) > 0 THEN 1 - sum((ARRIVAL_DELAY - pred_delay) ^ 2) / (count(*) * var_pop(ARRIVAL_DELAY)) END AS r2
FROM day_instances WHERE ARRIVAL_DELAY IS NOT NULL AND pred_delay IS NOT NULL GROUP BY 1
