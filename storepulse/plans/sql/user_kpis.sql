-- uses: current_users
SELECT count(*) AS live_users, count(*) FILTER (is_valid) AS valid_users,
       ifnull(favg(avg_order_price) FILTER (is_valid AND avg_order_price <> 0), 0) AS avg_order_price
FROM (SELECT *, price_sensitivity IS DISTINCT FROM 'unknown' AS is_valid FROM current_users)
