SELECT userid, total_orders, total_purchases, total_returns, spent::DOUBLE / nullif(priced, 0) AS avg_order_price,
       CASE WHEN spent < 80 * priced THEN 'high' WHEN spent < 120 * priced THEN 'medium' ELSE 'low' END
           AS price_sensitivity
FROM (
    SELECT userid, count(*) AS total_orders,
           count(*) FILTER (action = 'purchase') AS total_purchases,
           count(*) FILTER (action = 'return') AS total_returns,
           sum(price::VARCHAR::DECIMAL(38, 18)) AS spent, count(price) AS priced
    FROM cart_updates
    WHERE userid IS NOT NULL
    GROUP BY userid
)
