-- Validity periods of asset attributes: missing values are looked up among earlier
-- dates row by row, and each date belongs to the newest beginning up to it.
WITH staging AS (
    SELECT asset_id, load_date, nullif(symbol, '') AS s, nullif(asset_name, '') AS n,
           CASE WHEN rank = 0 THEN NULL WHEN rank <= 10 THEN 'Top_10' WHEN rank <= 50 THEN 'Top_50'
                WHEN rank <= 100 THEN 'Top_100' ELSE 'Other' END AS r
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
),
filled AS (
    SELECT a.asset_id, a.load_date,
           (SELECT arg_max(b.s, b.load_date) FROM staging b WHERE b.asset_id = a.asset_id AND b.load_date <= a.load_date AND b.s IS NOT NULL) AS symbol,
           (SELECT arg_max(b.n, b.load_date) FROM staging b WHERE b.asset_id = a.asset_id AND b.load_date <= a.load_date AND b.n IS NOT NULL) AS asset_name,
           (SELECT arg_max(b.r, b.load_date) FROM staging b WHERE b.asset_id = a.asset_id AND b.load_date <= a.load_date AND b.r IS NOT NULL) AS rank_category,
           (SELECT max(b.load_date) FROM staging b WHERE b.asset_id = a.asset_id AND b.load_date < a.load_date) AS before
    FROM staging a
),
beginnings AS (
    SELECT a.* FROM filled a LEFT JOIN filled b ON b.asset_id = a.asset_id AND b.load_date = a.before
    WHERE a.before IS NULL OR a.symbol IS DISTINCT FROM b.symbol OR a.asset_name IS DISTINCT FROM b.asset_name
          OR a.rank_category IS DISTINCT FROM b.rank_category
),
bounded AS (
    SELECT *, (SELECT min(n.load_date) FROM beginnings n WHERE n.asset_id = b.asset_id AND n.load_date > b.load_date) AS next_from
    FROM beginnings b
)
SELECT asset_id, load_date AS valid_from, (next_from - 1)::DATE AS valid_to, symbol, asset_name, rank_category,
       (SELECT count(*) FROM staging s WHERE s.asset_id = b.asset_id AND s.load_date >= b.load_date
                                            AND (b.next_from IS NULL OR s.load_date < b.next_from)) AS snapshots
FROM bounded b
