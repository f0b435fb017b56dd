SELECT instance_day, count(*) AS calls FROM day_instances
WHERE strftime(instance_day, '%Y-%m-%d') NOT IN (SELECT instance FROM experiment_results WHERE instance IS NOT NULL)
GROUP BY instance_day
