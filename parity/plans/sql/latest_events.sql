-- The newest 100 decoded change records of each (connector, source table) timeline.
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
)
SELECT * FROM (
    SELECT connector, source_table,
           row_number() OVER (PARTITION BY connector, source_table
                              ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC, topic DESC, kafka_partition DESC)::INTEGER AS rank,
           topic, kafka_partition, kafka_offset
    FROM decoded
) WHERE rank <= 100
