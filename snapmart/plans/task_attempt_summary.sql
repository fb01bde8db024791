-- Per task: attempts that started, their successes and failures, runs with a retry,
-- and the mean attempt duration in seconds.
WITH r AS (SELECT DISTINCT * FROM task_runs)
SELECT task_name,
       count_if(started_at IS NOT NULL)::BIGINT AS attempts,
       count_if(started_at IS NOT NULL AND state = 'success')::BIGINT AS successes,
       count_if(started_at IS NOT NULL AND state = 'failed')::BIGINT AS failures,
       count(DISTINCT CASE WHEN try_number > 1 THEN (dag_id, logical_date) END)::BIGINT AS retried_runs,
       avg(epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS mean_seconds
FROM r GROUP BY task_name
