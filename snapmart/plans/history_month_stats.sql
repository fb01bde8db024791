-- Per month partition of appended history: rows, distinct keys, batches, and the
-- rows a version merge removes.
SELECT (year(load_date) * 100 + month(load_date))::INTEGER AS load_month,
       count(*)::BIGINT AS row_total,
       count(DISTINCT (asset_id, load_date))::BIGINT AS keys,
       count(DISTINCT batch_id)::BIGINT AS batches,
       (count(*) - count(DISTINCT (asset_id, load_date)))::BIGINT AS redundant_rows
FROM asset_history GROUP BY 1
