-- uses: accepted_messages
SELECT log_partition, log_offset, doc ->> 'event_id' AS event_id, (doc ->> 'userid')::BIGINT AS userid,
       doc ->> 'session_id' AS session_id, doc ->> 'event_type' AS event_type, doc ->> 'productid' AS productid,
       doc ->> 'category' AS category, doc ->> 'query' AS query, (doc ->> 'ts')::BIGINT AS ts,
       CASE WHEN ts BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ts) END AS event_time
FROM accepted_messages
WHERE topic = 'clickstream'
