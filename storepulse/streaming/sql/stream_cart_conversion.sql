SELECT click.log_offset AS click_offset, cart.log_offset AS cart_offset, userid, productid,
       cart.ts - click.ts AS delay_ms, price
FROM clickstream click JOIN cart_updates cart USING (userid, productid)
WHERE event_type = 'add_to_cart' AND action = 'purchase' AND delay_ms BETWEEN 0 AND 900000
