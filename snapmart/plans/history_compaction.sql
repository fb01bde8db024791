-- Appended history cut down to the newest version of each asset and date, with its month key.
SELECT *, (year(load_date) * 100 + month(load_date))::INTEGER AS load_month
FROM asset_history
QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
