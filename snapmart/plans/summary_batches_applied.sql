-- For every batch and date it holds: the date's summary recomputed from all rows up to
-- that batch, compared with the one after the date's batch before.
WITH pairs AS (SELECT DISTINCT batch_id, load_date FROM asset_history),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY load_date ORDER BY batch_id) AS summary_version,
           dense_rank() OVER (ORDER BY batch_id) AS batch_order
    FROM pairs
),
seen AS (
    SELECT p.batch_id AS applied, h.*
    FROM pairs p JOIN asset_history h ON h.load_date = p.load_date AND h.batch_id <= p.batch_id
    QUALIFY row_number() OVER (PARTITION BY p.batch_id, h.asset_id, h.load_date ORDER BY h.load_datetime DESC, h.batch_id DESC) = 1
),
figures AS (
    SELECT applied, load_date, count(*) AS total_assets,
           {'n': count(*), 'cap': sum(market_cap), 'price': sum(price_usd), 'high': max(price_usd), 'low': min(price_usd), 'change': sum(change_24h),
            'up': count_if(change_24h > 0), 'down': count_if(change_24h < 0), 'top10': count_if(rank <= 10), 'top50': count_if(rank <= 50),
            'strong': count_if(change_24h > 10), 'growth': count_if(change_24h > 0 AND change_24h <= 10),
            'decline': count_if(change_24h <= 0 AND change_24h > -10), 'fall': count_if(change_24h <= -10)} AS all_figures
    FROM seen GROUP BY applied, load_date
)
SELECT n.batch_id, n.load_date, n.batch_order, n.summary_version, f.total_assets,
       (b.load_date IS NULL OR f.all_figures IS DISTINCT FROM bf.all_figures) AS figures_changed
FROM numbered n
JOIN figures f ON f.applied = n.batch_id AND f.load_date = n.load_date
LEFT JOIN numbered b ON b.load_date = n.load_date AND b.summary_version = n.summary_version - 1
LEFT JOIN figures bf ON bf.applied = b.batch_id AND bf.load_date = b.load_date
