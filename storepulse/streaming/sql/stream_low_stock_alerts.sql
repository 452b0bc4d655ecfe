SELECT log_offset, logged_at::TIMESTAMP AS logged_at, productid, stock,
       lag(stock) OVER (PARTITION BY productid ORDER BY log_offset) AS previous_stock,
       if(on_sale, 'email', 'push_notification') AS channel
FROM inventory
WHERE productid IS NOT NULL
QUALIFY stock < 20 AND (previous_stock < 20) IS NOT TRUE
