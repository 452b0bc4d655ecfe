-- uses: enriched_products
SELECT count(*) AS products_indexed, ifnull(list(DISTINCT category ORDER BY category), []) AS categories
FROM enriched_products
