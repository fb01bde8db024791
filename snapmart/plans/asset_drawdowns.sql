-- The worst fall of each asset from an earlier peak: every pair of an earlier and a later
-- date is looked at; falls are compared as doubles, and rounded from whole numbers.
WITH staging AS (
    SELECT asset_id, load_date, (price_usd::DECIMAL(38,8) * 100000000)::HUGEINT AS p
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
),
priced AS (SELECT * FROM staging WHERE p > 0),
falls AS (
    SELECT s.asset_id, s.load_date, s.p, max(b.p) AS peak
    FROM priced s JOIN priced b ON b.asset_id = s.asset_id AND b.load_date <= s.load_date
    GROUP BY ALL
),
worst AS (
    SELECT *, count(*) OVER (PARTITION BY asset_id) AS snapshots FROM falls
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY p::DOUBLE / peak::DOUBLE, load_date) = 1
)
SELECT asset_id, snapshots, (((peak - p) * 20000 + peak) // (2 * peak) / 100)::DECIMAL(5,2) AS max_drawdown_pct,
       CASE WHEN p < peak THEN (SELECT max(b.load_date) FROM priced b WHERE b.asset_id = w.asset_id AND b.load_date < w.load_date AND b.p = w.peak) END AS peak_date,
       CASE WHEN p < peak THEN load_date END AS trough_date,
       CASE WHEN p < peak THEN (SELECT min(b.load_date) FROM priced b WHERE b.asset_id = w.asset_id AND b.load_date > w.load_date AND b.p >= w.peak) END AS recovery_date
FROM worst w
