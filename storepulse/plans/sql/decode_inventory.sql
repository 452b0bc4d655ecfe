-- uses: accepted_messages
SELECT log_partition, log_offset, doc ->> 'productid' AS productid, doc ->> 'name' AS name, doc ->> 'brand' AS brand,
       doc ->> 'category' AS category, (doc ->> 'price')::DOUBLE AS price,
       (doc ->> 'sale_price')::DOUBLE AS sale_price, (doc ->> 'on_sale')::BOOLEAN AS on_sale,
       (doc ->> 'stock')::INT AS stock, (doc -> 'sizes_available')::INT[] AS sizes_available,
       (doc ->> 'updated_at')::BIGINT AS updated_at
FROM accepted_messages
WHERE topic = 'inventory'
