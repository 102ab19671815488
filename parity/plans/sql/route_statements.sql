-- Each statement event delivered to the viewer of its lower-cased host and to all_hosts.
WITH lines AS (
    SELECT json_extract_string(line, '$.timestamp') AS t, json_extract_string(line, '$.remote_host') AS host,
           json_extract_string(line, '$.message') AS message
    FROM pg_log_lines
    WHERE regexp_full_match(file_name, 'postgresql-.*\.json\.json') AND json_valid(line) AND json_type(line) = 'OBJECT'
), parts AS (
    SELECT *, regexp_extract(t, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})? ([+-])(\d{2})(:(\d{2}))?$',
                             ['base', 'frac', 'sign', 'hh', 'm', 'mm']) AS p
    FROM lines
), events AS (
    SELECT 'postgresql' AS source, lower(host) AS host, message AS sql_text,
           CASE WHEN p.base <> '' THEN
               try_strptime(p.base, '%Y-%m-%d %H:%M:%S')
               + to_microseconds(CASE WHEN p.frac = '' THEN 0 ELSE rpad(substr(p.frac, 2), 6, '0')::BIGINT END)
               - (CASE WHEN p.sign = '-' THEN -1 ELSE 1 END)
                 * (to_hours(p.hh::BIGINT) + to_minutes(coalesce(nullif(p.mm, '')::BIGINT, 0)))
           END AS ts
    FROM parts
), all_events AS (
    SELECT source, ts, host, sql_text FROM events WHERE ts IS NOT NULL
    UNION ALL
    SELECT 'oracle', event_time - INTERVAL 7 HOUR, userhost, sql_text FROM audit_trail
)
SELECT lower(host) AS viewer, source, ts, host, sql_text FROM all_events WHERE host IS NOT NULL
UNION ALL
SELECT 'all_hosts', source, ts, host, sql_text FROM all_events
