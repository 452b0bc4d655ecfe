SELECT cart.log_offset, cart.productid, cart.price AS paid, offer.log_offset AS inventory_offset,
       asked::DOUBLE AS eff_price,
       CASE WHEN asked IS NULL THEN 'no_inventory' WHEN paid IS NULL THEN 'no_price'
            ELSE ['under', 'equal', 'over'][sign(paid::VARCHAR::DECIMAL(18, 2) - asked) + 2] END AS status
FROM cart_updates cart
LEFT JOIN (
    SELECT *, coalesce(if(on_sale, sale_price, NULL), price, 0)::VARCHAR::DECIMAL(18, 2) AS asked FROM inventory
) offer ON offer.productid = cart.productid AND offer.logged_at <= cart.logged_at
QUALIFY row_number() OVER (PARTITION BY cart.log_offset ORDER BY offer.log_offset DESC) = 1
