-- uses: user_orders, product_orders
SELECT 'user' AS entity, userid::VARCHAR AS entity_id, * EXCLUDE (userid) FROM user_orders
UNION ALL BY NAME
SELECT 'product' AS entity, productid AS entity_id, total_orders FROM product_orders
