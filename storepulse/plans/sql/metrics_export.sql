-- uses: summary_gauges, product_gauges, user_context_table
FROM summary_gauges
UNION ALL SELECT 'product_stock', productid, stock FROM product_gauges
UNION ALL SELECT 'product_effective_price', productid, effective_price FROM product_gauges
UNION ALL SELECT 'product_profile_info', productid, 1 FROM product_gauges
UNION ALL SELECT 'user_profile_info', userid, 1 FROM user_context_table
