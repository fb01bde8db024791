-- The market overview of every date: totals, leaders (ties to the smallest symbol),
-- one row per pair of an exact 'BTC' row and an exact 'ETH' row of the date,
-- dominance half up to 2 places, sentiment decided on sum versus threshold * count.
WITH staging AS (
    SELECT asset_id, symbol, asset_name, rank AS market_rank, price_usd,
           change_24h AS price_change_24h_pct, market_cap, load_datetime AS loaded_at, load_date
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
),
totals AS (
    SELECT load_date, sum(market_cap) AS total_market_cap, sum((market_cap::DECIMAL(38,8) * 100)::HUGEINT) AS total_c,
           avg(price_change_24h_pct)::DOUBLE AS avg_change_24h,
           sum(price_change_24h_pct) AS change_sum, count(price_change_24h_pct) AS n,
           first(symbol ORDER BY price_usd DESC, symbol ASC) AS highest_price_symbol,
           first(symbol ORDER BY price_change_24h_pct DESC, symbol ASC) AS top_gainer_symbol,
           first(symbol ORDER BY price_change_24h_pct ASC, symbol ASC) AS top_loser_symbol
    FROM staging GROUP BY load_date
),
btc AS (SELECT load_date, (market_cap::DECIMAL(38,8) * 100)::HUGEINT AS c FROM staging WHERE symbol = 'BTC'),
eth AS (SELECT load_date, (market_cap::DECIMAL(38,8) * 100)::HUGEINT AS c FROM staging WHERE symbol = 'ETH')
SELECT t.load_date, t.total_market_cap::DECIMAL(38,2) AS total_market_cap,
       (((b.c * 20000 + t.total_c) // (2 * t.total_c)) / 100)::DECIMAL(5,2) AS btc_dominance_pct,
       (((e.c * 20000 + t.total_c) // (2 * t.total_c)) / 100)::DECIMAL(5,2) AS eth_dominance_pct,
       t.avg_change_24h, t.highest_price_symbol, t.top_gainer_symbol, t.top_loser_symbol,
       CASE WHEN t.change_sum > 5 * t.n THEN 'Very Bullish' WHEN t.change_sum > 0 THEN 'Bullish'
            WHEN t.change_sum > -5 * t.n THEN 'Bearish' ELSE 'Very Bearish' END AS market_sentiment
FROM totals t JOIN btc b ON b.load_date = t.load_date JOIN eth e ON e.load_date = t.load_date
