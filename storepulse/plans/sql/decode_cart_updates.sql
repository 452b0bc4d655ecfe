-- uses: accepted_messages
SELECT log_partition, log_offset, (doc ->> 'order_id')::BIGINT AS order_id, (doc ->> 'userid')::BIGINT AS userid,
       doc ->> 'productid' AS productid, (doc ->> 'price')::DOUBLE AS price, doc ->> 'action' AS action,
       (doc ->> 'ts')::BIGINT AS ts
FROM accepted_messages
WHERE topic = 'cart-updates'
