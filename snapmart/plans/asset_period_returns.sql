-- Price changes over 7, 30 and 90 days: the base is looked up row by row, and the
-- percentage is rounded half away from zero from whole numbers.
WITH staging AS (
    SELECT asset_id, load_date, symbol, price_usd, (price_usd::DECIMAL(38,8) * 100000000)::HUGEINT AS p
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
),
bases AS (
    SELECT s.*,
           (SELECT arg_max(b.p, b.load_date) FROM staging b WHERE b.asset_id = s.asset_id AND b.load_date <= s.load_date - 7) AS b7,
           (SELECT arg_max(b.p, b.load_date) FROM staging b WHERE b.asset_id = s.asset_id AND b.load_date <= s.load_date - 30) AS b30,
           (SELECT arg_max(b.p, b.load_date) FROM staging b WHERE b.asset_id = s.asset_id AND b.load_date <= s.load_date - 90) AS b90
    FROM staging s
)
SELECT asset_id, load_date, symbol, price_usd,
       CASE WHEN b7 > 0 THEN (sign(p - b7) * ((abs(p - b7) * 20000 + b7) // (2 * b7)) / 100)::DECIMAL(38,2) END AS change_7d_pct,
       CASE WHEN b30 > 0 THEN (sign(p - b30) * ((abs(p - b30) * 20000 + b30) // (2 * b30)) / 100)::DECIMAL(38,2) END AS change_30d_pct,
       CASE WHEN b90 > 0 THEN (sign(p - b90) * ((abs(p - b90) * 20000 + b90) // (2 * b90)) / 100)::DECIMAL(38,2) END AS change_90d_pct
FROM bases
