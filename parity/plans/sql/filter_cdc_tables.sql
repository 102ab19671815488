-- Decoded change records of SHOP tables other than PRICE_HISTORY (names ignoring case).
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
), decoded AS (
    SELECT topic, kafka_partition, kafka_offset,
           json_extract_string(env, '$.source.schema') || '.' || json_extract_string(env, '$.source.table') AS source_table
    FROM enveloped WHERE env IS NOT NULL AND json_type(env, '$.op') = 'VARCHAR'
)
SELECT * FROM decoded
WHERE regexp_full_match(lower(source_table), 'shop\..*') AND NOT regexp_full_match(lower(source_table), '.*\.price_history')
