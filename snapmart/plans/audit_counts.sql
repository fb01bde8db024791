-- Per load date: raw rows, rows with a positive price and cap, distinct assets among them.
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
)
SELECT load_date, count(*)::BIGINT AS rows_read,
       count_if(price_usd > 0 AND market_cap > 0)::BIGINT AS rows_valid,
       count(DISTINCT asset_id) FILTER (WHERE price_usd > 0 AND market_cap > 0)::BIGINT AS rows_kept
FROM typed GROUP BY load_date
