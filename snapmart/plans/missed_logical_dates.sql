-- Per job instance, the calendar dates strictly between its first and last date that have no row.
WITH span AS (SELECT dag_id, min(logical_date) AS lo, max(logical_date) AS hi FROM task_runs GROUP BY dag_id),
days AS (SELECT dag_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS missed_date FROM span)
SELECT d.dag_id, d.missed_date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM task_runs t WHERE t.dag_id = d.dag_id AND t.logical_date = d.missed_date)
