-- uses: current_users
SELECT userid::VARCHAR AS userid, ifnull(active_interest_category, '') AS category,
       ifnull(price_sensitivity, '') AS price_sensitivity, ifnull(recent_searches, 0)::VARCHAR AS recent_searches,
       ifnull(recent_cart_adds, 0)::VARCHAR AS recent_cart_adds, ifnull(total_orders, 0)::VARCHAR AS total_orders,
       ifnull(avg_order_price, 0)::VARCHAR::DECIMAL(18, 2)::VARCHAR AS avg_order_price
FROM current_users
WHERE current_users.price_sensitivity IS DISTINCT FROM 'unknown'
