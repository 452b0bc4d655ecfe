-- uses: product_catalog
SELECT productid,
       row_number() OVER (ORDER BY ifnull(category, ''), on_sale DESC, ifnull(demand_score, 0) DESC, productid)
           AS position,
       * EXCLUDE (productid)
FROM product_catalog
