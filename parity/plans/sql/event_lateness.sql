-- How far change records lie behind newer ones of their topic that arrived earlier, by day.
WITH first_seen AS (
    SELECT topic, msg_value, min(struct_pack(o := kafka_offset, p := kafka_partition, t := kafka_ts)) AS f
    FROM change_events WHERE msg_value IS NOT NULL GROUP BY topic, msg_key, msg_value
), enveloped AS (
    SELECT topic, f.t AS kafka_ts,
           CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN
                CASE WHEN json_type(msg_value, '$.payload') = 'OBJECT'
                     THEN json_extract(msg_value, '$.payload') ELSE msg_value::JSON END
           END AS env
    FROM first_seen
), records AS (
    SELECT topic, kafka_ts, json_extract(env, '$.source.ts_ms')::BIGINT AS ms_then
    FROM enveloped WHERE json_type(env, '$.op') = 'VARCHAR' AND json_extract(env, '$.source.ts_ms')::BIGINT IS NOT NULL
), late AS (
    SELECT topic, kafka_ts::DATE AS day, greatest(0, coalesce(max(ms_then) OVER (
        PARTITION BY topic ORDER BY kafka_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) - ms_then, 0)) AS ms
    FROM records
)
SELECT topic, day, count(*) AS records, count(*) FILTER (ms > 0) AS late_records,
       quantile_disc(ms, 0.99) AS p99_late_ms, max(ms) AS max_late_ms
FROM late GROUP BY topic, day
