-- One row per field of either image of a decoded change, with displayed values.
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
), fields AS (
    SELECT topic, kafka_partition, kafka_offset, b, a,
           unnest(list_distinct(list_concat(coalesce(json_keys(b), []), coalesce(json_keys(a), [])))) AS field
    FROM decoded
), vals AS (
    SELECT topic, kafka_partition, kafka_offset, field,
           json_extract(b, '$."' || field || '"') AS bv, json_extract(a, '$."' || field || '"') AS av
    FROM fields
)
SELECT topic, kafka_partition, kafka_offset, field,
       CASE WHEN bv IS NULL OR json_type(bv) = 'NULL' THEN '<<NULL>>' WHEN json_type(bv) = 'VARCHAR' AND bv ->> '$' = '' THEN '<<EMPTY>>'
            WHEN json_type(bv) = 'VARCHAR' THEN bv ->> '$' ELSE bv::VARCHAR END AS before_value,
       CASE WHEN av IS NULL OR json_type(av) = 'NULL' THEN '<<NULL>>' WHEN json_type(av) = 'VARCHAR' AND av ->> '$' = '' THEN '<<EMPTY>>'
            WHEN json_type(av) = 'VARCHAR' THEN av ->> '$' ELSE av::VARCHAR END AS after_value,
       (CASE WHEN bv IS NULL OR json_type(bv) = 'NULL' THEN NULL ELSE bv::VARCHAR END)
         IS DISTINCT FROM (CASE WHEN av IS NULL OR json_type(av) = 'NULL' THEN NULL ELSE av::VARCHAR END) AS changed
FROM vals
