-- uses: live_product_profile
SELECT 0 AS log_offset, NULL AS logged_at, false AS tombstone, * FROM live_product_profile
