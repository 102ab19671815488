-- Book rows of every page (the latest successful answer per page).
WITH best AS (
    SELECT page_no, arg_max(body, (requested_at, request_id)) AS body
    FROM api_pages WHERE page_no IS NOT NULL AND http_status = 200 GROUP BY page_no
), items AS (
    SELECT page_no, from_json(body, '[{"id":"VARCHAR","name":"VARCHAR","jan":"VARCHAR","publisher":"VARCHAR"}]') AS b
    FROM best
)
SELECT page_no, i::INTEGER AS pos, b[i].id AS id, b[i].name AS name, b[i].jan AS jan, b[i].publisher AS publisher
FROM items, range(1, len(b) + 1) t(i)
