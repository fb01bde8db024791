-- Staging rows of the newest date of the whole table.
WITH staging AS (
    SELECT asset_id, symbol, asset_name, rank AS market_rank, price_usd,
           change_24h AS price_change_24h_pct, market_cap, load_datetime AS loaded_at, load_date
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
)
SELECT * FROM staging WHERE load_date = (SELECT max(load_date) FROM staging)
