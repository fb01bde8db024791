-- Correlation and beta of each asset's 24-hour change with bitcoin's, on common dates.
WITH staging AS (
    SELECT asset_id, load_date, change_24h AS change
    FROM asset_history
    QUALIFY row_number() OVER (PARTITION BY asset_id, load_date ORDER BY load_datetime DESC, batch_id DESC) = 1
)
SELECT a.asset_id, count(*) AS days,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change::DOUBLE, b.change::DOUBLE) END AS correlation,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN covar_pop(a.change::DOUBLE, b.change::DOUBLE) / var_pop(b.change::DOUBLE) END AS beta
FROM staging a JOIN staging b ON b.load_date = a.load_date AND b.asset_id = 'bitcoin'
WHERE a.asset_id <> 'bitcoin'
GROUP BY a.asset_id
