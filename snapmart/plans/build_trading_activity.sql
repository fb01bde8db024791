-- Trading figures of the raw rows that core keeps. Percentages and the diluted cap are
-- rounded half away from zero from whole numbers.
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
           load_date,
           CASE WHEN regexp_full_match(trim(volumeUsd24Hr, E' \t'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(volumeUsd24Hr, E' \t') AS DECIMAL(38,2)) END AS volume_usd,
           CASE WHEN regexp_full_match(trim(supply, E' \t'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(supply, E' \t') AS DECIMAL(38,8)) END AS supply,
           CASE WHEN regexp_full_match(trim(maxSupply, E' \t'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(maxSupply, E' \t') AS DECIMAL(38,8)) END AS max_supply,
           CASE WHEN regexp_full_match(trim(vwap24Hr, E' \t'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(vwap24Hr, E' \t') AS DECIMAL(28,8)) END AS vwap_usd
    FROM raw_assets
),
kept AS (
    SELECT *, (volume_usd * 100)::HUGEINT AS v, (market_cap * 100)::HUGEINT AS c, (supply * 100000000)::HUGEINT AS s,
           (max_supply * 100000000)::HUGEINT AS m, (price_usd * 100000000)::HUGEINT AS p
    FROM typed
    WHERE price_usd > 0 AND market_cap > 0
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC NULLS LAST, price_usd DESC NULLS LAST, market_cap DESC NULLS LAST, change_24h DESC NULLS LAST, symbol ASC NULLS LAST, asset_name ASC NULLS LAST, rank ASC NULLS LAST, volume_usd DESC NULLS LAST, supply DESC NULLS LAST, max_supply DESC NULLS LAST, vwap_usd DESC NULLS LAST) = 1
)
SELECT asset_id, load_date, price_usd, market_cap, volume_usd, supply, max_supply, vwap_usd,
       (sign(v) * ((abs(v) * 20000 + c) // (2 * c))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) AS turnover_pct,
       CASE WHEN m > 0 THEN (sign(s) * ((abs(s) * 20000 + m) // (2 * m))::DECIMAL(38,0) * 0.01)::DECIMAL(38,2) END AS issued_pct,
       (sign(m) * ((p * abs(m) + 50000000000000) // 100000000000000)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS diluted_cap
FROM kept
