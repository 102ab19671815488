-- Inputs that failed to parse or validate: bad log lines and times, undecodable change
-- records, sales lines of the wrong width.
WITH first_seen AS (
    SELECT topic, msg_key, msg_value, min(struct_pack(o := kafka_offset, p := kafka_partition)) AS f
    FROM change_events WHERE msg_value IS NOT NULL GROUP BY ALL
), enveloped AS (
    SELECT topic, f.p AS kafka_partition, f.o AS kafka_offset,
           CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN
                CASE WHEN json_type(msg_value, '$.payload') = 'OBJECT'
                     THEN json_extract(msg_value, '$.payload') ELSE msg_value::JSON END
           END AS env
    FROM first_seen
), log_lines AS (
    SELECT * FROM pg_log_lines WHERE regexp_full_match(file_name, 'postgresql-.*\.json\.json')
), times AS (
    SELECT file_name, line_no, line,
           regexp_full_match(coalesce((CASE WHEN json_valid(line) THEN json_extract_string(line, '$.timestamp') END), ''),
               '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})? [+-]\d{2}(:\d{2})?') AS good_form,
           try_strptime(substr((CASE WHEN json_valid(line) THEN json_extract_string(line, '$.timestamp') END), 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS good_date
    FROM log_lines WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) END, '') = 'OBJECT'
), csv AS (
    SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM trade_csv
), csv_fields AS (
    SELECT *, regexp_extract_all(t, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM csv
)
SELECT 'pg_log_lines' AS source, file_name || ':' || line_no AS locator, 'bad_json' AS reason, line AS raw
FROM log_lines WHERE coalesce(CASE WHEN json_valid(line) THEN json_type(line) END, '') <> 'OBJECT'
UNION ALL
SELECT 'pg_log_lines', file_name || ':' || line_no, 'bad_time', line FROM times WHERE NOT (good_form AND good_date)
UNION ALL
SELECT 'change_events', e.topic || '/' || e.kafka_partition || '/' || e.kafka_offset, 'bad_json', f.msg_value
FROM enveloped e JOIN first_seen f ON e.topic = f.topic AND e.kafka_partition = f.f.p AND e.kafka_offset = f.f.o
WHERE e.env IS NULL OR json_type(e.env, '$.op') IS DISTINCT FROM 'VARCHAR'
UNION ALL
SELECT 'trade_csv', file_name || ':' || line_no, 'bad_field_count', line FROM csv_fields
WHERE trim(t) <> '' AND len(f) <> 14
  AND f <> ['Region', 'Country', 'Item Type', 'Sales Channel', 'Order Priority', 'Order Date', 'Order ID',
            'Ship Date', 'Units Sold', 'Unit Price', 'Unit Cost', 'Total Revenue', 'Total Cost', 'Total Profit']
