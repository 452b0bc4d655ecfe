-- uses: latest_inventory, product_orders, latest_metadata
SELECT productid, latest_inventory.name, brand, category, price, sale_price, on_sale, stock,
       ifnull(total_orders, 0) AS total_orders,
       ifnull(demand_score, 0) AS demand_score,
       CASE WHEN stock < 20 THEN 'low' WHEN stock < 50 THEN 'medium' ELSE 'high' END AS stock_trend,
       ifnull(avg_rating, 0) AS avg_rating
FROM latest_inventory
LEFT JOIN product_orders USING (productid)
LEFT JOIN latest_metadata USING (productid)
