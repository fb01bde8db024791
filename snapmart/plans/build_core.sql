-- The clean core table: typed rows with a positive price and cap, one per asset
-- and day: the newest load time, then the greatest price, cap and change, then the
-- smallest symbol, name and rank (NULL last).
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
core AS (
    SELECT * FROM typed
    WHERE price_usd IS NOT NULL AND price_usd > 0 AND market_cap IS NOT NULL AND market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC NULLS LAST, price_usd DESC NULLS LAST, market_cap DESC NULLS LAST, change_24h DESC NULLS LAST, symbol ASC NULLS LAST, asset_name ASC NULLS LAST, rank ASC NULLS LAST) = 1
)
SELECT * FROM core
