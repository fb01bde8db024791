-- Status of every HTTP-200 body, once per response id: malformed unless a JSON
-- object; missing_key without top-level data or timestamp; empty_data when data
-- is null, not an array or empty; else valid with its record count.
WITH a AS (SELECT DISTINCT ON (response_id) * FROM api_responses WHERE http_status = 200),
k AS (
    SELECT response_id, request_id, body,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object
    FROM a
)
SELECT response_id, request_id,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN NOT (list_contains(json_keys(body), 'data') AND list_contains(json_keys(body), 'timestamp')) THEN 'missing_key'
            WHEN json_type(body, '$.data') <> 'ARRAY' OR json_array_length(body, '$.data') = 0 THEN 'empty_data'
            ELSE 'valid' END AS status,
       CASE WHEN is_object AND list_contains(json_keys(body), 'data') AND list_contains(json_keys(body), 'timestamp')
                 AND json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0
            THEN json_array_length(body, '$.data')::INTEGER END AS record_count
FROM k
