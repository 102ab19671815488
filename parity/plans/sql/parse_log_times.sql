-- Log time texts of JSON log lines as UTC times, with a flag for texts of another form.
WITH lines AS (
    SELECT file_name, line_no, json_extract_string(line, '$.timestamp') AS t
    FROM pg_log_lines
    WHERE regexp_full_match(file_name, 'postgresql-.*\.json\.json') AND json_valid(line)
      AND json_type(line) = 'OBJECT'
), parts AS (
    SELECT *, regexp_extract(t, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})? ([+-])(\d{2})(:(\d{2}))?$',
                             ['base', 'frac', 'sign', 'hh', 'm', 'mm']) AS p
    FROM lines
), timed AS (
    SELECT file_name, line_no,
           CASE WHEN p.base <> '' THEN
               try_strptime(p.base, '%Y-%m-%d %H:%M:%S')
               + to_microseconds(CASE WHEN p.frac = '' THEN 0 ELSE rpad(substr(p.frac, 2), 6, '0')::BIGINT END)
               - (CASE WHEN p.sign = '-' THEN -1 ELSE 1 END)
                 * (to_hours(p.hh::BIGINT) + to_minutes(coalesce(nullif(p.mm, '')::BIGINT, 0)))
           END AS ts_utc
    FROM parts
)
SELECT file_name, line_no, ts_utc, ts_utc IS NOT NULL AS ok FROM timed
