-- Asset-days written by more than one batch. A batch is late when a smaller
-- batch_id of the same key has a greater load_datetime (checked pairwise here).
WITH r AS (SELECT DISTINCT * FROM asset_history),
k AS (SELECT asset_id, load_date FROM r GROUP BY ALL HAVING count(DISTINCT batch_id) > 1)
SELECT r.asset_id, r.load_date,
       count(DISTINCT r.batch_id)::BIGINT AS batches,
       count(DISTINCT r.load_datetime)::BIGINT AS versions,
       first(r.batch_id ORDER BY r.load_datetime DESC, r.batch_id DESC) AS winning_batch_id,
       count(DISTINCT r.batch_id) FILTER (WHERE EXISTS (
           SELECT 1 FROM r r2 WHERE r2.asset_id = r.asset_id AND r2.load_date = r.load_date
             AND r2.batch_id < r.batch_id AND r2.load_datetime > r.load_datetime))::BIGINT AS late_batches,
       (count(DISTINCT r.price_usd) > 1 OR count(DISTINCT r.market_cap) > 1 OR count(DISTINCT r.change_24h) > 1) AS values_differ
FROM r JOIN k ON k.asset_id = r.asset_id AND k.load_date = r.load_date
GROUP BY r.asset_id, r.load_date
