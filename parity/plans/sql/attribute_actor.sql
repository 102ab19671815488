-- The first non-empty user id of after, then before, lower-cased, per decoded change record.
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
    SELECT topic, kafka_partition, kafka_offset, json_extract_string(env, '$.op') AS op,
           json_extract_string(env, '$.source.connector') AS connector,
           json_extract_string(env, '$.source.schema') || '.' || json_extract_string(env, '$.source.table') AS source_table,
           json_extract(env, '$.ts_ms')::BIGINT AS ts_ms,
           CASE WHEN json_type(env, '$.before') = 'OBJECT' THEN json_extract(env, '$.before') END AS b,
           CASE WHEN json_type(env, '$.after') = 'OBJECT' THEN json_extract(env, '$.after') END AS a
    FROM enveloped WHERE env IS NOT NULL AND json_type(env, '$.op') = 'VARCHAR'
), candidates AS (
    SELECT d.topic, d.kafka_partition, d.kafka_offset, c.ord, c.img, c.name
    FROM decoded d, (VALUES (1, 'a', 'update_user_id'), (2, 'a', 'delete_user_id'),
                            (3, 'b', 'update_user_id'), (4, 'b', 'delete_user_id')) c(ord, img, name)
), valued AS (
    SELECT c.topic, c.kafka_partition, c.kafka_offset, c.ord,
           (SELECT json_extract(CASE c.img WHEN 'a' THEN d.a ELSE d.b END, '$."' || k || '"')
            FROM unnest(json_keys(CASE c.img WHEN 'a' THEN d.a ELSE d.b END)) t(k) WHERE lower(k) = c.name LIMIT 1) AS v
    FROM candidates c JOIN decoded d USING (topic, kafka_partition, kafka_offset)
)
SELECT d.topic, d.kafka_partition, d.kafka_offset,
       (SELECT lower(v ->> '$') FROM valued x
        WHERE x.topic = d.topic AND x.kafka_partition = d.kafka_partition AND x.kafka_offset = d.kafka_offset
          AND json_type(v) = 'VARCHAR' AND v ->> '$' <> '' ORDER BY ord LIMIT 1) AS actor
FROM decoded d
