-- uses: recommendation_format_check
SELECT event.log_offset, event.userid, named.productid, CASE
    WHEN named.productid IS NULL THEN 'no_product'
    WHEN product.log_offset IS NULL THEN 'unknown_product'
    WHEN shopper.log_offset IS NULL THEN 'unknown_user'
    WHEN (category = active_interest_category) IS NOT TRUE THEN 'wrong_category'
    WHEN stock = 0 THEN 'sold_out'
    WHEN lower(price_sensitivity) = 'low' OR lower(price_sensitivity) = 'high' AND eff_price <= 90
         OR lower(price_sensitivity) = 'medium' AND eff_price BETWEEN 80 AND 120 THEN 'ok'
    ELSE 'outside_price_band'
END AS verdict
FROM recommendations event
JOIN recommendation_format_check named ON named.log_offset = event.log_offset
LEFT JOIN (
    SELECT *, coalesce(if(on_sale, sale_price, NULL), price, 0)::VARCHAR::DECIMAL(18, 2) AS eff_price
    FROM product_profile_log
    WHERE NOT tombstone
) product ON product.productid = named.productid AND product.logged_at <= event.logged_at
LEFT JOIN (FROM user_profile_log WHERE NOT tombstone) shopper
    ON shopper.userid = event.userid AND shopper.logged_at <= event.logged_at
WHERE event.agent_type = 'personalization'
QUALIFY row_number() OVER (PARTITION BY event.log_offset ORDER BY product.log_offset DESC, shopper.log_offset DESC) = 1
