-- Parsed lines of the most recently modified log file (ties to the greatest name).
WITH files AS (
    SELECT file_name, max(file_mtime) AS m FROM pg_log_lines
    WHERE regexp_full_match(file_name, 'postgresql-.*\.json\.json') GROUP BY file_name
), newest AS (SELECT file_name FROM files ORDER BY m DESC, file_name DESC LIMIT 1)
SELECT file_name, line_no, json_extract_string(line, '$.timestamp') AS log_time,
       json_extract_string(line, '$.ps') AS ps, json_extract_string(line, '$.message') AS message
FROM pg_log_lines
WHERE file_name IN (SELECT file_name FROM newest) AND json_valid(line) AND json_type(line) = 'OBJECT'
