-- Typed fields of every JSON-object line of the PostgreSQL log files.
WITH l AS (
    SELECT file_name, line_no, line FROM (
        SELECT file_name, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM pg_log_lines
        WHERE regexp_full_match(file_name, 'postgresql-.*\.json\.json')
    ) WHERE json_type(line) = 'OBJECT'
)
SELECT file_name, line_no, line ->> '$.timestamp' AS log_time, line ->> '$.user' AS user_name,
       line ->> '$.dbname' AS dbname, (line ->> '$.pid')::INTEGER AS pid, line ->> '$.remote_host' AS remote_host,
       line ->> '$.session_id' AS session_id, (line ->> '$.line_num')::INTEGER AS line_num, line ->> '$.ps' AS ps,
       line ->> '$.vxid' AS vxid, line ->> '$.error_severity' AS error_severity, line ->> '$.message' AS message,
       line ->> '$.detail' AS detail, line ->> '$.application_name' AS application_name,
       (line ->> '$.query_id')::BIGINT AS query_id
FROM l
