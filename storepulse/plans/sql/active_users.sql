-- uses: current_users
SELECT (row_number() OVER (ORDER BY userid))::INT AS rank, userid, total_orders, avg_order_price, price_sensitivity,
       active_interest_category, count(*) OVER () AS active_total
FROM current_users
WHERE total_orders > 0
QUALIFY rank <= 10
