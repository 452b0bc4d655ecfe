-- uses: current_products
SELECT calls.*, profile.productid IS NOT NULL AS found, profile.* EXCLUDE (productid)
FROM (SELECT DISTINCT call_id, productid FROM tool_calls WHERE tool = 'product_profile') calls
LEFT JOIN current_products profile ON profile.productid = calls.productid
