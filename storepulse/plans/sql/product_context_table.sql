-- uses: product_catalog
SELECT productid, ifnull(name, '') AS name, ifnull(category, '') AS category,
       price::VARCHAR::DECIMAL(18, 2)::VARCHAR AS price,
       ifnull(sale_price::VARCHAR::DECIMAL(18, 2)::VARCHAR, '') AS sale_price,
       eff_price::DECIMAL(18, 2)::VARCHAR AS effective_price, on_sale::VARCHAR AS on_sale,
       ifnull(stock, 0)::VARCHAR AS stock, ifnull(stock_trend, '') AS stock_trend,
       ifnull(demand_score, 0)::VARCHAR::DECIMAL(18, 2)::VARCHAR AS demand_score
FROM product_catalog
