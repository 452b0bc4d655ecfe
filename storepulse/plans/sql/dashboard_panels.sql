-- uses: metrics_export
SELECT panel, 1 AS position, '' AS label, ifnull(sum(value), 0) AS value
FROM (VALUES
    ('valid_users', 'valid_user_profiles_total'), ('products', 'live_products_total'),
    ('low_stock', 'low_stock_products_total'), ('recommendations', 'recommendations_total'),
    ('avg_spend', 'avg_order_price_all'), ('avg_price', 'avg_effective_product_price')
) figures(panel, metric)
LEFT JOIN metrics_export USING (metric)
GROUP BY panel
UNION ALL
SELECT 'sensitivity', (row_number() OVER (ORDER BY label))::INT, label, value
FROM metrics_export WHERE metric = 'users_by_price_sensitivity'
UNION ALL
SELECT 'category', (row_number() OVER (ORDER BY label))::INT, label, value
FROM metrics_export WHERE metric = 'users_by_active_category'
UNION ALL
SELECT 'top_prices', (row_number() OVER (ORDER BY value DESC, label))::INT AS place, label, value
FROM metrics_export WHERE metric = 'product_effective_price' QUALIFY place <= 10
UNION ALL
SELECT 'user_context', (row_number() OVER (ORDER BY label::BIGINT))::INT AS place, label, value
FROM metrics_export WHERE metric = 'user_profile_info' QUALIFY place <= 12
UNION ALL
SELECT 'product_context', (row_number() OVER (ORDER BY label))::INT AS place, label, value
FROM metrics_export WHERE metric = 'product_profile_info' QUALIFY place <= 12
