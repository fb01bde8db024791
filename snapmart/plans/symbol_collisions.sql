-- (date, symbol) pairs shared by more than one asset, symbols compared exactly.
WITH staging AS (
    SELECT asset_id, symbol, load_date
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
)
SELECT load_date, symbol, count(*)::BIGINT AS asset_count, list_sort(list(asset_id)) AS asset_ids
FROM staging GROUP BY load_date, symbol HAVING count(*) > 1
