-- Basic log profile: message after its first ': ' (else '・ '), application DML only.
WITH lines AS (
    SELECT file_name, line_no, json_extract_string(line, '$.message') AS message,
           json_extract_string(line, '$.application_name') AS app
    FROM pg_log_lines
    WHERE regexp_full_match(file_name, 'postgresql-.*\.json\.json') AND json_valid(line) AND json_type(line) = 'OBJECT'
), cut AS (
    SELECT *, regexp_replace(CASE WHEN strpos(message, ': ') > 0 THEN substr(message, strpos(message, ': ') + 2)
                                  WHEN strpos(message, '・ ') > 0 THEN substr(message, strpos(message, '・ ') + 2)
                                  ELSE message END, '^\s+|\s+$', '', 'g') AS sql
    FROM lines
)
SELECT file_name, line_no, sql FROM cut
WHERE NOT contains(lower(sql), 'pg_catalog') AND NOT contains(lower(sql), 'pg_replication_slots')
  AND (starts_with(upper(sql), 'SELECT') OR starts_with(upper(sql), 'INSERT') OR starts_with(upper(sql), 'UPDATE')
       OR starts_with(upper(sql), 'DELETE'))
  AND NOT contains(coalesce(app, ''), 'Debezium')
