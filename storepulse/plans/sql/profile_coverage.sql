SELECT entity, clicks > 0 AS in_clicks, carts > 0 AS in_carts, stocked > 0 AS in_inventory,
       described > 0 AS in_metadata, count(*) AS id_count, sum(clicks)::BIGINT AS click_rows,
       sum(carts)::BIGINT AS cart_rows
FROM (
    SELECT entity, id, count_if(origin = 'click') AS clicks, count_if(origin = 'cart') AS carts,
           count_if(origin = 'inventory') AS stocked, count_if(origin = 'metadata') AS described
    FROM (
        SELECT 'user' AS entity, userid::VARCHAR AS id, 'click' AS origin FROM clickstream
        UNION ALL SELECT 'user', userid::VARCHAR, 'cart' FROM cart_updates
        UNION ALL SELECT 'product', productid, 'click' FROM clickstream
        UNION ALL SELECT 'product', productid, 'cart' FROM cart_updates
        UNION ALL SELECT 'product', productid, 'inventory' FROM inventory
        UNION ALL SELECT 'product', productid, 'metadata' FROM product_metadata
    )
    WHERE id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
