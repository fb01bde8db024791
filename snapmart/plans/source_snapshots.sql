-- Per request: attempts 1 to 3 walked in order, the first HTTP-200 JSON object
-- accepted; ok when its envelope has data and timestamp and a non-empty data
-- array, invalid otherwise, exhausted without an accepted attempt.
WITH a AS (
    SELECT DISTINCT ON (response_id) *,
           (http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)) AS took
    FROM api_responses
),
acc AS (
    SELECT request_id, min(load_date) AS load_date,
           arg_min(response_id, attempt_no * 1e19 + response_id) FILTER (WHERE took AND attempt_no <= 3) AS accepted,
           min(attempt_no) FILTER (WHERE took AND attempt_no <= 3) AS used
    FROM a GROUP BY request_id
)
SELECT acc.request_id, acc.load_date,
       CASE WHEN accepted IS NULL THEN 'exhausted'
            WHEN list_contains(json_keys(b.body), 'data') AND list_contains(json_keys(b.body), 'timestamp')
                 AND json_type(b.body, '$.data') = 'ARRAY' AND json_array_length(b.body, '$.data') > 0 THEN 'ok'
            ELSE 'invalid' END AS outcome,
       coalesce(used, 3)::INTEGER AS attempts_used,
       accepted AS accepted_response_id,
       (CASE coalesce(used, 3) WHEN 1 THEN 0 WHEN 2 THEN 1 ELSE 3 END)::INTEGER AS wait_seconds
FROM acc LEFT JOIN a b ON b.response_id = acc.accepted
