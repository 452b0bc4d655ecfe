-- uses: accepted_messages
SELECT log_partition, log_offset, doc ->> 'productid' AS productid, doc ->> 'name' AS name,
       doc ->> 'description' AS description, (doc -> 'attributes')::VARCHAR[] AS attributes,
       (doc ->> 'avg_rating')::DOUBLE AS avg_rating, (doc ->> 'review_count')::INT AS review_count,
       doc ->> 'gender' AS gender, (doc ->> 'weight_grams')::INT AS weight_grams, (doc ->> 'drop_mm')::INT AS drop_mm,
       (doc -> 'similar_products')::VARCHAR[] AS similar_products, (doc ->> 'updated_at')::BIGINT AS updated_at
FROM accepted_messages
WHERE topic = 'product-metadata'
