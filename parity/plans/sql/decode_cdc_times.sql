-- Epoch-microsecond time fields of decoded change images as UTC+07:00 texts.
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
), decoded AS (
    SELECT *, json_extract_string(env, '$.op') AS op FROM enveloped
    WHERE env IS NOT NULL AND json_type(env, '$.op') = 'VARCHAR'
), images AS (
    SELECT topic, kafka_partition, kafka_offset, 'before' AS image, json_extract(env, '$.before') AS img
    FROM decoded WHERE op IN ('c', 'u', 'd')
    UNION ALL
    SELECT topic, kafka_partition, kafka_offset, 'after', json_extract(env, '$.after') FROM decoded WHERE op IN ('c', 'u')
), fields AS (
    SELECT topic, kafka_partition, kafka_offset, image, k AS field, json_extract(img, '$."' || k || '"') AS v
    FROM images, unnest(json_keys(img)) t(k)
    WHERE json_type(img) = 'OBJECT'
)
SELECT topic, kafka_partition, kafka_offset, image, field,
       CASE WHEN v::BIGINT = 0 THEN ''
            ELSE strftime(make_timestamp(v::BIGINT) + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S.%g') || '.'
                 || lpad((v::BIGINT % 1000)::VARCHAR, 3, '0') END AS value_text
FROM fields
WHERE json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND (contains(upper(field), 'DATETIME') OR contains(upper(field), 'TIMESTAMP') OR contains(upper(field), 'DATE')
       OR contains(upper(field), 'ALLOCATED_YMD') OR contains(upper(field), 'POST_TERM_TO') OR contains(upper(field), 'POST_TERM_FROM'))
  AND v::DOUBLE BETWEEN 0 AND 2147483647000000
