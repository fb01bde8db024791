-- Per date and core field: rows, NULL values, and present values the cast cannot read.
WITH r AS (
    SELECT load_date, rank, symbol, name, priceUsd, changePercent24Hr, marketCapUsd,
           regexp_full_match(trim(rank, E' \t'), '[+-]?[0-9]+') AND TRY_CAST(trim(rank, E' \t') AS INTEGER) IS NOT NULL AS rank_ok,
           regexp_full_match(trim(priceUsd, E' \t'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(trim(priceUsd, E' \t') AS DECIMAL(28,8)) IS NOT NULL AS price_ok,
           regexp_full_match(trim(changePercent24Hr, E' \t'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(trim(changePercent24Hr, E' \t') AS DECIMAL(18,8)) IS NOT NULL AS change_ok,
           regexp_full_match(trim(marketCapUsd, E' \t'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(trim(marketCapUsd, E' \t') AS DECIMAL(38,2)) IS NOT NULL AS cap_ok
    FROM raw_assets
)
SELECT load_date, 'rank' AS field, count(*)::BIGINT AS total_rows, count_if(rank IS NULL)::BIGINT AS null_rows,
       count_if(rank IS NOT NULL AND NOT rank_ok)::BIGINT AS unreadable_rows FROM r GROUP BY load_date
UNION ALL
SELECT load_date, 'symbol', count(*), count_if(symbol IS NULL), 0 FROM r GROUP BY load_date
UNION ALL
SELECT load_date, 'name', count(*), count_if(name IS NULL), 0 FROM r GROUP BY load_date
UNION ALL
SELECT load_date, 'priceUsd', count(*), count_if(priceUsd IS NULL), count_if(priceUsd IS NOT NULL AND NOT price_ok) FROM r GROUP BY load_date
UNION ALL
SELECT load_date, 'changePercent24Hr', count(*), count_if(changePercent24Hr IS NULL),
       count_if(changePercent24Hr IS NOT NULL AND NOT change_ok) FROM r GROUP BY load_date
UNION ALL
SELECT load_date, 'marketCapUsd', count(*), count_if(marketCapUsd IS NULL), count_if(marketCapUsd IS NOT NULL AND NOT cap_ok) FROM r GROUP BY load_date
