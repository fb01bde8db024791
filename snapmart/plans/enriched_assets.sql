-- Staging plus the share of all-history market cap (exact, half up to 2 places),
-- rank and movement labels, and price * change / 100 rounded half away from zero.
-- Shares use integer cents; the USD change uses the product in units of 1e-16.
WITH staging AS (
    SELECT asset_id, symbol, asset_name, rank AS market_rank, price_usd,
           change_24h AS price_change_24h_pct, market_cap, load_datetime AS loaded_at, load_date
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
),
units AS (
    SELECT *, (market_cap::DECIMAL(38,8) * 100)::HUGEINT AS cap_c,
           (price_usd::DECIMAL(38,8) * 100000000)::HUGEINT * (price_change_24h_pct::DECIMAL(38,8) * 100000000)::HUGEINT AS prod
    FROM staging
),
total AS (SELECT sum(cap_c) AS total_c FROM units)
SELECT asset_id, symbol, asset_name, market_rank, price_usd, price_change_24h_pct, market_cap, loaded_at, load_date,
       (((cap_c * 20000 + total_c) // (2 * total_c)) / 100)::DECIMAL(5,2) AS market_share_pct,
       CASE WHEN market_rank <= 10 THEN 'Top_10' WHEN market_rank <= 50 THEN 'Top_50'
            WHEN market_rank <= 100 THEN 'Top_100' ELSE 'Other' END AS rank_category,
       CASE WHEN price_change_24h_pct > 10 THEN 'Strong_Growth' WHEN price_change_24h_pct > 0 THEN 'Growth'
            WHEN price_change_24h_pct > -10 THEN 'Decline' ELSE 'Strong_Decline' END AS price_movement_category,
       ((CASE WHEN prod < 0 THEN -1 ELSE 1 END) * ((abs(prod) + 5000000000000000) // 10000000000000000) / 100)::DECIMAL(38,2)
           AS price_change_usd
FROM units, total
