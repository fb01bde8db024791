-- Asset-days whose current row changes when the newest batch of every date loaded by
-- several batches is withdrawn from history.
WITH listed AS (
    SELECT DISTINCT max(batch_id) AS batch_id FROM asset_history GROUP BY load_date HAVING count(DISTINCT batch_id) > 1
),
before AS (
    SELECT * FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
),
remaining AS (
    SELECT * FROM asset_history WHERE batch_id NOT IN (FROM listed)
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
)
SELECT b.asset_id, b.load_date, b.batch_id AS withdrawn_batch_id, r.batch_id AS restored_batch_id,
       coalesce(r.market_cap, 0) - b.market_cap AS cap_change
FROM before b LEFT JOIN remaining r USING (asset_id, load_date)
WHERE b.batch_id IN (FROM listed)
