-- uses: topic_elements, published_results
SELECT i.topic_partition, i.topic_offset, r.pollution_type, i.sensor_id, min(r.publish_ts) AS publish_ts,
       floor((epoch_us(min(r.publish_ts)) - epoch_us(event_ts)) / 1000)::BIGINT AS end_to_end_ms,
       floor((epoch_us(min(r.publish_ts)) - epoch_us(ingest_ts)) / 1000)::BIGINT AS processing_ms
FROM topic_elements AS i JOIN published_results AS r ON r.sensor_id = i.sensor_id AND r.pollution_type = i.value_type
WHERE topic = 'report' AND value_type IN ('P1', 'P2') AND window_start <= event_ts AND event_ts < window_end
  AND r.publish_ts BETWEEN ingest_ts AND ingest_ts + INTERVAL 1 HOUR
GROUP BY i.topic_partition, i.topic_offset, r.pollution_type, i.sensor_id, event_ts, ingest_ts
