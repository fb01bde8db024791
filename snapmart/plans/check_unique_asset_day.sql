-- The uniqueness check of (asset_id, load_date) on history as appended.
SELECT asset_id, load_date, count(*)::BIGINT AS row_count
FROM asset_history GROUP BY asset_id, load_date HAVING count(*) > 1
