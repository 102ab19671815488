-- Book rows placed at start_index + position; the latest answer wins.
WITH e AS (
    SELECT start_index + i - 1 AS row_index, requested_at, request_id, b[i] AS item
    FROM (SELECT *, from_json(body, '[{"id":"VARCHAR","name":"VARCHAR","jan":"VARCHAR","publisher":"VARCHAR"}]') AS b
          FROM api_pages WHERE start_index IS NOT NULL AND http_status = 200),
         range(1, len(b) + 1) t(i)
)
SELECT row_index, arg_max(item, (requested_at, request_id)).id AS id,
       arg_max(item, (requested_at, request_id)).name AS name,
       arg_max(item, (requested_at, request_id)).jan AS jan,
       arg_max(item, (requested_at, request_id)).publisher AS publisher
FROM e GROUP BY row_index
