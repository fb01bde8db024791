-- For every run whose latest attempts leave a task unfinished: the tasks from the
-- first unfinished one to the end of the job, numbered, with the run's rank among
-- its job instance's unfinished runs in date order.
WITH r AS (SELECT DISTINCT * FROM task_runs),
final AS (
    SELECT dag_id, logical_date, task_name, first(state ORDER BY try_number DESC, task_run_id DESC) AS state
    FROM r GROUP BY ALL
),
grid AS (
    SELECT dag_id, logical_date, unnest(['fetch_snapshot', 'refine_core', 'append_history', 'install_packages',
                                         'build_models', 'test_models']) AS task_name,
           unnest([1, 2, 3, 4, 5, 6]) AS pos
    FROM (SELECT DISTINCT dag_id, logical_date FROM r)
),
first_open AS (
    SELECT g.dag_id, g.logical_date, min(g.pos) AS start
    FROM grid g LEFT JOIN final f ON f.dag_id = g.dag_id AND f.logical_date = g.logical_date AND f.task_name = g.task_name
    WHERE f.state IS DISTINCT FROM 'success'
    GROUP BY g.dag_id, g.logical_date
)
SELECT g.dag_id, dense_rank() OVER (PARTITION BY g.dag_id ORDER BY g.logical_date)::INTEGER AS run_order,
       g.logical_date, (g.pos - o.start + 1)::INTEGER AS task_order, g.task_name
FROM grid g JOIN first_open o ON o.dag_id = g.dag_id AND o.logical_date = g.logical_date
WHERE g.pos >= o.start
