-- Open, high, low and close price per asset and day, week and month on the loader's clock (UTC+3).
WITH typed AS (
    SELECT id AS asset_id, symbol, name AS asset_name,
           CASE WHEN regexp_full_match(trim(rank, E' \t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(rank, E' \t') AS INTEGER) END AS rank,
           CASE WHEN regexp_full_match(trim(priceUsd, E' \t'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(priceUsd, E' \t') AS DECIMAL(28,8)) END AS price_usd,
           CASE WHEN regexp_full_match(trim(changePercent24Hr, E' \t'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(changePercent24Hr, E' \t') AS DECIMAL(18,8)) END AS change_24h,
           CASE WHEN regexp_full_match(trim(marketCapUsd, E' \t'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(marketCapUsd, E' \t') AS DECIMAL(38,2)) END AS market_cap,
           TRY_STRPTIME(trim(load_datetime, E' \t') || ' +0300', '%Y-%m-%d %H:%M:%S %z') AS load_datetime,
           load_date
    FROM raw_assets
),
quotes AS (
    SELECT asset_id, load_datetime, price_usd, (load_datetime AT TIME ZONE 'UTC' + INTERVAL 3 HOUR)::DATE AS day
    FROM typed
    WHERE price_usd > 0 AND market_cap > 0 AND load_datetime IS NOT NULL
),
grained AS (
    SELECT *, 'day' AS grain, day AS period_start FROM quotes
    UNION ALL SELECT *, 'week', date_trunc('week', day)::DATE FROM quotes
    UNION ALL SELECT *, 'month', date_trunc('month', day)::DATE FROM quotes
)
SELECT asset_id, grain, period_start,
       first(price_usd ORDER BY load_datetime, price_usd DESC) AS open_price, max(price_usd) AS high_price, min(price_usd) AS low_price,
       first(price_usd ORDER BY load_datetime DESC, price_usd DESC) AS close_price, count(DISTINCT load_datetime) AS quotes
FROM grained
GROUP BY asset_id, grain, period_start
