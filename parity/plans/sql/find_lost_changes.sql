-- Stock changes that don't fit what the item's previous change left.
WITH first_seen AS (
    SELECT topic, msg_key, msg_value, min(struct_pack(o := kafka_offset, p := kafka_partition)) AS f
    FROM change_events WHERE msg_value IS NOT NULL AND topic IN ('ora.SHOP.STOCK_ITEM', 'pg.shop.stock_item') GROUP BY ALL
), enveloped AS (
    SELECT topic, f.p AS kafka_partition, f.o AS kafka_offset, msg_key,
           CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN
                CASE WHEN json_type(msg_value, '$.payload') = 'OBJECT'
                     THEN json_extract(msg_value, '$.payload') ELSE msg_value::JSON END
           END AS env
    FROM first_seen
), records AS (
    SELECT topic, kafka_partition, kafka_offset, msg_key, json_extract_string(env, '$.op') AS op,
           coalesce(json_extract_string(env, '$.source.scn'), json_extract_string(env, '$.source.lsn'))::BIGINT AS position,
           CASE WHEN json_type(env, '$.before') = 'OBJECT' THEN json_extract(env, '$.before') END AS b,
           CASE WHEN json_type(env, '$.after') = 'OBJECT' THEN json_extract(env, '$.after') END AS a
    FROM enveloped WHERE json_extract_string(env, '$.op') IN ('c', 'r', 'u', 'd')
), previous AS (
    SELECT *, lag(op) OVER w AS p_op, lag(a) OVER w AS p_a FROM records WHERE position IS NOT NULL
    WINDOW w AS (PARTITION BY topic, msg_key ORDER BY position, kafka_offset, kafka_partition)
), judged AS (
    SELECT *, CASE WHEN op = 'u' AND p_op <> 'd' AND b IS NOT NULL AND p_a IS NOT NULL THEN
        list_sort(list_filter(list_distinct(list_concat(json_keys(b), json_keys(p_a))), lambda k:
            nullif(json_extract(b, '$."' || k || '"')::VARCHAR, 'null')
            IS DISTINCT FROM nullif(json_extract(p_a, '$."' || k || '"')::VARCHAR, 'null'))) ELSE [] END AS fields
    FROM previous WHERE p_op IS NOT NULL AND op <> 'r'
)
SELECT topic, kafka_partition, kafka_offset, msg_key,
       CASE WHEN op = 'c' THEN 'lost_delete' WHEN p_op = 'd' THEN 'lost_insert' ELSE 'lost_change' END AS finding, fields
FROM judged
WHERE (op = 'c' AND p_op <> 'd') OR (op <> 'c' AND p_op = 'd') OR len(fields) > 0
