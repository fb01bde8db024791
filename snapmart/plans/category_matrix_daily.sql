-- Per date and (rank label, movement label) pair present: rows and their market cap.
WITH staging AS (
    SELECT rank AS market_rank, change_24h AS price_change_24h_pct, market_cap, load_date
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
)
SELECT load_date,
       CASE WHEN market_rank <= 10 THEN 'Top_10' WHEN market_rank <= 50 THEN 'Top_50'
            WHEN market_rank <= 100 THEN 'Top_100' ELSE 'Other' END AS rank_category,
       CASE WHEN price_change_24h_pct > 10 THEN 'Strong_Growth' WHEN price_change_24h_pct > 0 THEN 'Growth'
            WHEN price_change_24h_pct > -10 THEN 'Decline' ELSE 'Strong_Decline' END AS price_movement_category,
       count(*)::BIGINT AS assets, sum(market_cap)::DECIMAL(38,2) AS market_cap
FROM staging GROUP BY ALL
