-- Appended history merged to one row per (asset_id, load_date): the row with
-- the greatest (load_datetime, batch_id); copies of one append count once.
SELECT asset_id, symbol, asset_name, rank, price_usd, change_24h, market_cap, load_datetime, load_date, batch_id
FROM asset_history
QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
