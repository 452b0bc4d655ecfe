-- uses: current_products
SELECT productid, name, category, ifnull(stock, 0) AS stock,
       coalesce(if(on_sale, sale_price, NULL), price, 0) AS effective_price
FROM current_products
