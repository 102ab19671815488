-- Records of the change topics (heartbeats left out), each (topic, partition, offset) once.
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) topic, kafka_partition, kafka_offset, kafka_ts, msg_key, msg_value
FROM change_events WHERE regexp_full_match(topic, 'ora\..*|pg\.shop\..*')
