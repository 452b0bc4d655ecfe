WITH instants AS (
    SELECT productid, logged_at AS valid_from FROM inventory
    UNION SELECT productid, logged_at FROM cart_updates
    UNION SELECT productid, logged_at FROM product_metadata
),
profiles AS (
    SELECT t.productid, valid_from, struct_pack(
        name, brand, category, price, sale_price, on_sale, stock,
        total_orders := (SELECT count(*) FROM cart_updates c WHERE c.productid = t.productid AND c.logged_at <= valid_from),
        avg_rating := ifnull((
            SELECT arg_max_null(m.avg_rating, m.log_offset) FROM product_metadata m
            WHERE m.productid = t.productid AND m.logged_at <= valid_from
        ), 0)
    ) AS profile
    FROM instants t JOIN inventory i ON i.productid = t.productid AND i.logged_at <= valid_from
    QUALIFY row_number() OVER (PARTITION BY t.productid, valid_from ORDER BY i.log_offset DESC) = 1
),
changes AS (
    SELECT productid, valid_from, profile.* FROM profiles
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY productid ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY productid ORDER BY valid_from) AS valid_to,
       total_orders / 100 AS demand_score,
       CASE WHEN stock < 20 THEN 'low' WHEN stock < 50 THEN 'medium' ELSE 'high' END AS stock_trend
FROM changes
