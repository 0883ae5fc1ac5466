WITH r AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM endpoint_receipts
),
c AS (
    SELECT *, (transport_error IS NOT NULL OR http_status IS NULL OR http_status < 200 OR http_status > 299
               OR json_extract_string(j, '$.error') IS NOT NULL) AS failed
    FROM r
)
, m AS (
    SELECT receipt_id, run_id, CAST(json_extract(j, '$.messages[*]') AS JSON[]) AS msgs
    FROM c WHERE NOT failed AND json_type(j, '$.messages') = 'ARRAY'
)
SELECT receipt_id, run_id, CAST(i AS INTEGER) AS position, json_extract_string(msgs[i], '$.message') AS message
FROM m, range(1, len(msgs) + 1) t(i)
WHERE json_extract_string(msgs[i], '$.type') = 'warning'
