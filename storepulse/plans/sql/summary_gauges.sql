-- uses: user_kpis, product_kpis, users_by_price_sensitivity, users_by_active_category, recommendations_by_agent
SELECT 'live_users_total' AS metric, '' AS label, live_users::DOUBLE AS value FROM user_kpis
UNION ALL SELECT 'valid_user_profiles_total', '', valid_users FROM user_kpis
UNION ALL SELECT 'avg_order_price_all', '', avg_order_price FROM user_kpis
UNION ALL SELECT 'live_products_total', '', live_products FROM product_kpis
UNION ALL SELECT 'low_stock_products_total', '', low_stock_products FROM product_kpis
UNION ALL SELECT 'products_on_sale_total', '', products_on_sale FROM product_kpis
UNION ALL SELECT 'avg_effective_product_price', '', avg_effective_price FROM product_kpis
UNION ALL SELECT 'users_by_price_sensitivity', * FROM users_by_price_sensitivity
UNION ALL SELECT 'users_by_active_category', * FROM users_by_active_category
UNION ALL SELECT 'recommendations_total', * FROM recommendations_by_agent
