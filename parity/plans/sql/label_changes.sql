-- Decoded change records (repeats and re-sends removed) with a readable operation name.
WITH first_seen AS (
    SELECT topic, msg_key, msg_value,
           min(struct_pack(o := kafka_offset, p := kafka_partition)) AS f
    FROM change_events WHERE msg_value IS NOT NULL GROUP BY ALL
), enveloped AS (
    SELECT topic, f.p AS kafka_partition, f.o AS kafka_offset,
           CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN
                CASE WHEN json_type(msg_value, '$.payload') = 'OBJECT'
                     THEN json_extract(msg_value, '$.payload') ELSE msg_value::JSON END
           END AS env
    FROM first_seen
)
SELECT topic, kafka_partition, kafka_offset, json_extract_string(env, '$.op') AS op,
       CASE json_extract_string(env, '$.op') WHEN 'c' THEN 'INSERT' WHEN 'u' THEN 'UPDATE'
            WHEN 'd' THEN 'DELETE' WHEN 'r' THEN 'SNAPSHOT' ELSE 'UNKNOWN' END AS operation
FROM enveloped
WHERE env IS NOT NULL AND json_type(env, '$.op') = 'VARCHAR'
