-- uses: current_products
SELECT count(*) AS live_products, count(*) FILTER (stock_trend = 'low') AS low_stock_products,
       count(*) FILTER (on_sale) AS products_on_sale,
       ifnull(favg(coalesce(if(on_sale, sale_price, NULL), price, 0)), 0) AS avg_effective_price
FROM current_products
