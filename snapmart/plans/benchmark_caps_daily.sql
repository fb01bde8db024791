-- Staging rows whose symbol is exactly 'BTC' or 'ETH', with their day's total cap
-- and their share of it, exact, half up to 2 places.
WITH staging AS (
    SELECT asset_id, symbol, market_cap, load_date
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
),
days AS (SELECT load_date, sum(market_cap) AS day_market_cap, sum((market_cap::DECIMAL(38,8) * 100)::HUGEINT) AS day_c
         FROM staging GROUP BY load_date)
SELECT s.load_date, s.asset_id, s.symbol, s.market_cap, d.day_market_cap::DECIMAL(38,2) AS day_market_cap,
       ((((s.market_cap::DECIMAL(38,8) * 100)::HUGEINT * 20000 + d.day_c) // (2 * d.day_c)) / 100)::DECIMAL(5,2) AS dominance_pct
FROM staging s JOIN days d ON d.load_date = s.load_date
WHERE s.symbol IN ('BTC', 'ETH')
