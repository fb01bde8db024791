-- Record fields of valid HTTP-200 envelopes (once per response id) and the JSON
-- kinds of their values: null, number, string, or anything else.
WITH a AS (SELECT DISTINCT ON (response_id) * FROM api_responses WHERE http_status = 200),
ok AS (
    SELECT body FROM a
    WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
      AND list_contains(json_keys(body), 'data') AND list_contains(json_keys(body), 'timestamp')
      AND json_type(body, '$.data') = 'ARRAY' AND json_array_length(body, '$.data') > 0
),
recs AS (SELECT unnest(json_extract(body, '$.data[*]')) AS rec FROM ok),
kv AS (SELECT rec, unnest(json_keys(rec)) AS k FROM recs WHERE json_type(rec) = 'OBJECT'),
kinds AS (SELECT k, json_type(rec, '$."' || replace(k, '"', '\"') || '"') AS t FROM kv)
SELECT k AS field_name, count(*)::BIGINT AS records_with_field,
       count_if(t = 'NULL')::BIGINT AS null_values,
       count_if(t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))::BIGINT AS number_values,
       count_if(t = 'VARCHAR')::BIGINT AS string_values,
       count_if(t NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'VARCHAR'))::BIGINT AS other_values
FROM kinds GROUP BY k
