-- After replaying runs in time order with partition overwrite: each date keeps the
-- rows of its latest run only.
SELECT * FROM raw_assets r
WHERE load_datetime = (SELECT max(load_datetime) FROM raw_assets r2 WHERE r2.load_date = r.load_date)
