-- For each staging row with an earlier date of the same asset: the previous date
-- and price, the change from it in percent (exact, half up to 2 places, in units
-- of 1e-8 of a dollar) and the reported change minus it.
WITH staging AS (
    SELECT asset_id, price_usd, change_24h AS price_change_24h_pct, load_date
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
),
prev AS (
    SELECT *, lag(load_date) OVER (PARTITION BY asset_id ORDER BY load_date) AS prev_load_date,
           lag(price_usd) OVER (PARTITION BY asset_id ORDER BY load_date) AS prev_price_usd
    FROM staging
),
units AS (
    SELECT *, ((price_usd - prev_price_usd)::DECIMAL(38,8) * 100000000)::HUGEINT AS d,
           (prev_price_usd::DECIMAL(38,8) * 100000000)::HUGEINT AS base
    FROM prev WHERE prev_load_date IS NOT NULL
)
SELECT asset_id, load_date, prev_load_date, (load_date - prev_load_date)::INTEGER AS days_between,
       price_usd, prev_price_usd, price_change_24h_pct AS reported_change_pct,
       ((CASE WHEN d < 0 THEN -1 ELSE 1 END) * ((abs(d) * 20000 + base) // (2 * base)) / 100)::DECIMAL(38,2) AS actual_change_pct,
       (price_change_24h_pct - ((CASE WHEN d < 0 THEN -1 ELSE 1 END) * ((abs(d) * 20000 + base) // (2 * base)) / 100)::DECIMAL(38,2))::DECIMAL(38,8) AS drift_pct
FROM units
