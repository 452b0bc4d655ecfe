-- uses: current_products, live_product_profile
SELECT *, if(productid IN (SELECT productid FROM current_products), 'updated', 'inserted') AS outcome
FROM live_product_profile
UNION ALL BY NAME
SELECT * EXCLUDE (updated_at), 'kept' AS outcome
FROM current_products ANTI JOIN live_product_profile USING (productid)
