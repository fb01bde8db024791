-- Runs whose load_date differs from the date of their load_datetime text.
SELECT load_date, load_datetime, run_date, (run_date - load_date)::INTEGER AS lag_days, run_rows
FROM (SELECT load_date, load_datetime, CAST(substr(load_datetime, 1, 10) AS DATE) AS run_date, count(*)::BIGINT AS run_rows
      FROM raw_assets GROUP BY load_date, load_datetime)
WHERE run_date <> load_date
