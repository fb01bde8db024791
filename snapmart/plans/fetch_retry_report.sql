-- Per execution date: requests by outcome under the fetch rules, and attempts
-- (once per response id, attempt 3 at most) by failure kind. A body is a JSON
-- object when json_valid holds and its type is OBJECT.
WITH a AS (
    SELECT DISTINCT ON (response_id) *,
           (http_status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)) AS took
    FROM api_responses
),
acc AS (
    SELECT request_id, min(load_date) AS load_date,
           arg_min(response_id, attempt_no * 1e19 + response_id) FILTER (WHERE took AND attempt_no <= 3) AS accepted
    FROM a GROUP BY request_id
),
outcome AS (
    SELECT acc.request_id, acc.load_date,
           CASE WHEN accepted IS NULL THEN 'exhausted'
                WHEN list_contains(json_keys(b.body), 'data') AND list_contains(json_keys(b.body), 'timestamp')
                     AND json_type(b.body, '$.data') = 'ARRAY' AND json_array_length(b.body, '$.data') > 0 THEN 'ok'
                ELSE 'invalid' END AS outcome
    FROM acc LEFT JOIN a b ON b.response_id = acc.accepted
),
req AS (
    SELECT load_date, count(*) AS requests, count_if(outcome = 'ok') AS ok_requests,
           count_if(outcome = 'invalid') AS invalid_requests, count_if(outcome = 'exhausted') AS exhausted_requests
    FROM outcome GROUP BY load_date
),
att AS (
    SELECT load_date, count(*) AS attempts, count_if(http_status IS NULL) AS transport_failures,
           count_if(http_status <> 200) AS http_failures,
           count_if(http_status = 200 AND NOT took) AS malformed_bodies
    FROM a WHERE attempt_no <= 3 GROUP BY load_date
)
SELECT req.load_date, requests::BIGINT AS requests, ok_requests::BIGINT AS ok_requests,
       invalid_requests::BIGINT AS invalid_requests, exhausted_requests::BIGINT AS exhausted_requests,
       coalesce(attempts, 0)::BIGINT AS attempts, coalesce(transport_failures, 0)::BIGINT AS transport_failures,
       coalesce(http_failures, 0)::BIGINT AS http_failures, coalesce(malformed_bodies, 0)::BIGINT AS malformed_bodies
FROM req LEFT JOIN att ON att.load_date = req.load_date
