-- Chain-linked price index: each date is paired with the snapshot date before it by
-- a plain self join, and the running product is taken step by step.
WITH RECURSIVE staging AS (
    SELECT asset_id, price_usd::DOUBLE AS price, market_cap::DOUBLE AS cap, load_date
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
),
dates AS (
    SELECT d.load_date, (SELECT max(load_date) FROM asset_history b WHERE b.load_date < d.load_date) AS before
    FROM (SELECT DISTINCT load_date FROM asset_history) d
),
steps AS (
    SELECT d.load_date, d.before, count(b.asset_id) AS members, sum(b.cap * a.price / b.price) / sum(b.cap) AS growth
    FROM dates d
    LEFT JOIN staging a ON a.load_date = d.load_date
    LEFT JOIN staging b ON b.load_date = d.before AND b.asset_id = a.asset_id AND b.price > 0 AND b.cap > 0
    GROUP BY d.load_date, d.before
),
chain AS (
    SELECT load_date, members, NULL::DOUBLE AS growth, 100.0::DOUBLE AS index_value FROM steps WHERE before IS NULL
    UNION ALL
    SELECT s.load_date, s.members, s.growth, c.index_value * coalesce(s.growth, 1) FROM chain c JOIN steps s ON s.before = c.load_date
)
SELECT load_date, members, growth, index_value FROM chain
