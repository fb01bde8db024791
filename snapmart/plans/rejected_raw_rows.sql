-- Raw rows the refine step drops, with the first reason that applies; among the
-- valid rows of a key all but the kept one are superseded.
WITH typed AS (
    SELECT id AS asset_id, load_datetime AS raw_clock, priceUsd AS raw_price, marketCapUsd AS raw_cap, symbol, name AS asset_name,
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
ranked AS (
    SELECT *, CASE WHEN price_usd IS NULL THEN 'bad_price' WHEN price_usd <= 0 THEN 'nonpositive_price'
                   WHEN market_cap IS NULL THEN 'missing_cap' WHEN market_cap <= 0 THEN 'nonpositive_cap' END AS bad,
           row_number() OVER (PARTITION BY asset_id, load_date, (price_usd > 0 AND market_cap > 0)
                              ORDER BY load_datetime DESC NULLS LAST, price_usd DESC NULLS LAST, market_cap DESC NULLS LAST, change_24h DESC NULLS LAST, symbol ASC NULLS LAST, asset_name ASC NULLS LAST, rank ASC NULLS LAST, raw_price, raw_cap) AS rn
    FROM typed
)
SELECT asset_id AS id, load_date, raw_clock AS load_datetime, raw_price AS priceUsd, raw_cap AS marketCapUsd,
       coalesce(bad, 'superseded') AS reason
FROM ranked WHERE bad IS NOT NULL OR rn > 1
