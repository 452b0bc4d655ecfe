-- uses: latest_metadata, latest_inventory
SELECT productid, ifnull(latest_metadata.name, '') AS name, ifnull(description, '') AS description,
       ifnull([item FOR item IN attributes IF item IS NOT NULL], []) AS attributes, ifnull(avg_rating, 0) AS avg_rating,
       ifnull(category, 'lifestyle') AS category, ifnull(price, 0) AS price, sale_price,
       ifnull(on_sale, false) AS on_sale,
       CASE WHEN price >= 130 THEN 'premium' WHEN price >= 80 THEN 'mid-range' ELSE 'budget' END AS price_tier
FROM latest_metadata LEFT JOIN latest_inventory USING (productid)
WHERE productid <> ''
