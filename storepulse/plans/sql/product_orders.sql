SELECT productid, count(*) AS total_orders, count(*) / 100 AS demand_score
FROM cart_updates
WHERE productid IS NOT NULL
GROUP BY productid
