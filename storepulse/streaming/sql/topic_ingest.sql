-- uses: archived_messages, accepted_messages
SELECT topic,
       (SELECT count(*) FROM archived_messages m WHERE m.topic = t.topic) AS messages,
       (SELECT count(*) FROM archived_messages m WHERE m.topic = t.topic AND ifnull(msg_value, '') = '') AS skipped,
       (SELECT count(*) FROM accepted_messages m WHERE m.topic = t.topic) AS accepted,
       (SELECT count(*)
        FROM archived_messages m ANTI JOIN accepted_messages USING (topic, log_partition, log_offset)
        WHERE m.topic = t.topic AND msg_value <> '') AS quarantined
FROM (VALUES ('clickstream'), ('cart-updates'), ('inventory'), ('product-metadata')) t(topic)
