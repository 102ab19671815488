-- Logged statements with the duration and protocol prefix removed.
WITH l AS (
    SELECT file_name, line_no, line ->> '$.message' AS message FROM (
        SELECT file_name, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM pg_log_lines
        WHERE regexp_full_match(file_name, 'postgresql-.*\.json\.json')
    ) WHERE json_type(line) = 'OBJECT' AND line ->> '$.ps' IN ('BIND', 'SELECT', 'INSERT', 'UPDATE', 'DELETE', 'TRUNCATE')
), m AS (
    SELECT *, regexp_extract(message,
        '(?is)^\s*(?:duration: [0-9]+\.[0-9]+ ms\s+(?:bind|execute|parse)\s+(?:<unnamed>|S_[0-9]+):\s+)?((?:SELECT|INSERT|UPDATE|DELETE|TRUNCATE)\b.*)$', 1) AS body
    FROM l
)
SELECT file_name, line_no,
       regexp_replace(CASE WHEN body <> '' THEN body ELSE message END, '^\s+|\s+$', '', 'g') AS sql
FROM m
