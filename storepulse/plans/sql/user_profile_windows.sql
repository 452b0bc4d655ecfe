-- uses: user_intent, user_orders
SELECT user_intent.*, 15 AS intent_window_minutes,
       ifnull(total_orders, 0) AS total_orders,
       ifnull(total_purchases, 0) AS total_purchases,
       ifnull(total_returns, 0) AS total_returns,
       ifnull(avg_order_price, 0) AS avg_order_price,
       ifnull(price_sensitivity, 'unknown') AS price_sensitivity
FROM user_intent
LEFT JOIN user_orders USING (userid)
