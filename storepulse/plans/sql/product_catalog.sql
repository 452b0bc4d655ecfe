-- uses: current_products
SELECT productid, name, brand, category, ifnull(price, 0) AS price, sale_price, ifnull(on_sale, false) AS on_sale,
       coalesce(if(on_sale, sale_price, NULL), price, 0)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS eff_price,
       stock, stock_trend, demand_score, avg_rating
FROM current_products
