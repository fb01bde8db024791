-- For every run, the first task in job order whose latest attempt did not succeed.
WITH r AS (SELECT DISTINCT * FROM task_runs),
final AS (
    SELECT dag_id, logical_date, task_name, first(state ORDER BY try_number DESC, task_run_id DESC) AS state,
           max(try_number) AS tries
    FROM r GROUP BY ALL
),
grid AS (
    SELECT dag_id, logical_date, unnest(['fetch_snapshot', 'refine_core', 'append_history', 'install_packages',
                                         'build_models', 'test_models']) AS task_name,
           unnest([1, 2, 3, 4, 5, 6]) AS pos
    FROM (SELECT DISTINCT dag_id, logical_date FROM r)
),
blocked AS (
    SELECT g.dag_id, g.logical_date, g.task_name, f.state, f.tries
    FROM grid g LEFT JOIN final f ON f.dag_id = g.dag_id AND f.logical_date = g.logical_date AND f.task_name = g.task_name
    WHERE f.state IS DISTINCT FROM 'success'
    QUALIFY row_number() OVER (PARTITION BY g.dag_id, g.logical_date ORDER BY g.pos) = 1
)
SELECT runs.dag_id, runs.logical_date, b.task_name AS resume_from, b.state AS blocking_state, b.tries::INTEGER AS tries
FROM (SELECT DISTINCT dag_id, logical_date FROM r) runs
LEFT JOIN blocked b ON b.dag_id = runs.dag_id AND b.logical_date = runs.logical_date
