-- Decoded change records with images as maps of display text.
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
), shown AS (
    SELECT *,
        CASE WHEN b IS NOT NULL THEN map_from_entries(
            list_transform(coalesce(json_keys(b), []), lambda k: struct_pack(k := k, v :=
                CASE WHEN json_type(json_extract(b, '$."' || k || '"')) = 'NULL' THEN NULL
                     WHEN json_type(json_extract(b, '$."' || k || '"')) = 'VARCHAR' THEN json_extract(b, '$."' || k || '"') ->> '$'
                     ELSE json_extract(b, '$."' || k || '"')::VARCHAR END))) END AS before,
        CASE WHEN a IS NOT NULL THEN map_from_entries(
            list_transform(coalesce(json_keys(a), []), lambda k: struct_pack(k := k, v :=
                CASE WHEN json_type(json_extract(a, '$."' || k || '"')) = 'NULL' THEN NULL
                     WHEN json_type(json_extract(a, '$."' || k || '"')) = 'VARCHAR' THEN json_extract(a, '$."' || k || '"') ->> '$'
                     ELSE json_extract(a, '$."' || k || '"')::VARCHAR END))) END AS after
    FROM decoded
)
SELECT topic, kafka_partition, kafka_offset, op, connector, source_table, ts_ms, before, after FROM shown
