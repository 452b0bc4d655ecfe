-- uses: archived_inventory AS inventory, decode_cart_updates AS cart_updates, archived_metadata AS product_metadata, live_product_profile
SELECT * FROM live_product_profile
