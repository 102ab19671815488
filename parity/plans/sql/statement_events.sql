-- PostgreSQL log entries with parsable times and every audit row, in one shape.
WITH lines AS (
    SELECT json_extract_string(line, '$.timestamp') AS t, json_extract_string(line, '$.remote_host') AS host,
           json_extract_string(line, '$.user') AS user_name, json_extract_string(line, '$.ps') AS action,
           json_extract_string(line, '$.message') AS message, json_extract_string(line, '$.error_severity') AS sev
    FROM pg_log_lines
    WHERE regexp_full_match(file_name, 'postgresql-.*\.json\.json') AND json_valid(line) AND json_type(line) = 'OBJECT'
), parts AS (
    SELECT *, regexp_extract(t, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})? ([+-])(\d{2})(:(\d{2}))?$',
                             ['base', 'frac', 'sign', 'hh', 'm', 'mm']) AS p
    FROM lines
), timed AS (
    SELECT *, CASE WHEN p.base <> '' THEN
               try_strptime(p.base, '%Y-%m-%d %H:%M:%S')
               + to_microseconds(CASE WHEN p.frac = '' THEN 0 ELSE rpad(substr(p.frac, 2), 6, '0')::BIGINT END)
               - (CASE WHEN p.sign = '-' THEN -1 ELSE 1 END)
                 * (to_hours(p.hh::BIGINT) + to_minutes(coalesce(nullif(p.mm, '')::BIGINT, 0)))
           END AS ts
    FROM parts
)
SELECT 'postgresql' AS source, ts, lower(host) AS host, user_name, action, message AS sql_text,
       CASE WHEN sev IN ('ERROR', 'FATAL', 'PANIC') THEN message END AS error, NULL::BIGINT AS scn
FROM timed WHERE ts IS NOT NULL
UNION ALL
SELECT 'oracle', event_time - INTERVAL 7 HOUR, userhost, username, action_name, sql_text, NULL, scn
FROM audit_trail
