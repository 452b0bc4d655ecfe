-- uses: archived_messages
WITH declared AS (
    SELECT topic, kind, unnest(string_split(fields, ' ')) AS field
    FROM (VALUES
        ('clickstream', 'text', 'event_id session_id event_type productid category query'),
        ('clickstream', 'bigint', 'userid ts'),
        ('cart-updates', 'text', 'productid action'),
        ('cart-updates', 'bigint', 'order_id userid ts'),
        ('cart-updates', 'double', 'price'),
        ('inventory', 'text', 'productid name brand category'),
        ('inventory', 'double', 'price sale_price'),
        ('inventory', 'flag', 'on_sale'),
        ('inventory', 'int', 'stock'),
        ('inventory', 'ints', 'sizes_available'),
        ('inventory', 'bigint', 'updated_at'),
        ('product-metadata', 'text', 'productid name description gender'),
        ('product-metadata', 'texts', 'attributes similar_products'),
        ('product-metadata', 'double', 'avg_rating'),
        ('product-metadata', 'int', 'review_count weight_grams drop_mm'),
        ('product-metadata', 'bigint', 'updated_at')
    ) types(topic, kind, fields)
),
fields AS (
    SELECT topic, log_partition, log_offset, kind, json_type(doc, '$.' || field) AS found,
           json_extract_string(doc, '$.' || field) AS text
    FROM archived_messages JOIN declared USING (topic)
),
misfits AS (
    FROM fields
    WHERE text IS NOT NULL AND NOT CASE kind
        WHEN 'text' THEN found NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
        WHEN 'flag' THEN found = 'BOOLEAN'
        WHEN 'int' THEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'double' THEN ifnull(isfinite(try_cast(text AS DOUBLE)), false)
        WHEN 'ints' THEN found = 'ARRAY' AND regexp_full_match(text, '\[(("?-?[0-9]+"?|null),?)*\]')
        WHEN 'texts' THEN found = 'ARRAY'
    END
)
FROM archived_messages ANTI JOIN misfits USING (topic, log_partition, log_offset)
WHERE doc IS NOT NULL
