-- Per date, core rows as they would be loaded against current history, matched by asset and date.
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
),
loaded AS (
    SELECT asset_id, load_date, coalesce(symbol, '') AS symbol, coalesce(asset_name, '') AS asset_name, coalesce(rank, 0) AS rank,
           price_usd, coalesce(change_24h, 0) AS change_24h, market_cap
    FROM core
),
stored AS (
    SELECT * FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
),
dates AS (SELECT load_date FROM loaded UNION SELECT load_date FROM stored)
SELECT load_date,
       (SELECT count(*) FROM loaded c WHERE c.load_date = d.load_date) AS core_rows,
       (SELECT count(*) FROM stored h WHERE h.load_date = d.load_date) AS history_rows,
       (SELECT count(*) FROM loaded c ANTI JOIN stored h USING (asset_id, load_date) WHERE c.load_date = d.load_date) AS missing_rows,
       (SELECT count(*) FROM stored h ANTI JOIN loaded c USING (asset_id, load_date) WHERE h.load_date = d.load_date) AS extra_rows,
       (SELECT count(*) FROM loaded c JOIN stored h USING (asset_id, load_date)
        WHERE c.load_date = d.load_date AND (c.symbol <> h.symbol OR c.asset_name <> h.asset_name OR c.rank <> h.rank
              OR c.price_usd <> h.price_usd OR c.change_24h <> h.change_24h OR c.market_cap <> h.market_cap)) AS differing_rows,
       (coalesce((SELECT sum(market_cap) FROM loaded c WHERE c.load_date = d.load_date), 0)
        - coalesce((SELECT sum(market_cap) FROM stored h WHERE h.load_date = d.load_date), 0))::DECIMAL(38,2) AS cap_difference
FROM dates d
