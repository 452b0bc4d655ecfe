-- uses: live_product_profile
SELECT * FROM live_product_profile
