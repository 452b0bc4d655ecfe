WITH ticks AS (
    SELECT DISTINCT make_timestamp((epoch_us(logged_at) + 14999999) // 15000000 * 15000000) AS sampled_at
    FROM (SELECT logged_at, tombstone FROM user_profile_log UNION SELECT logged_at, tombstone FROM product_profile_log)
    WHERE NOT tombstone
),
users AS (
    SELECT sampled_at, count(*) AS live, count(*) FILTER (price_sensitivity IS DISTINCT FROM 'unknown') AS known,
           favg(avg_order_price) FILTER (price_sensitivity IS DISTINCT FROM 'unknown' AND avg_order_price <> 0) AS mean
    FROM (
        SELECT sampled_at, max(log_offset) AS log_offset
        FROM ticks JOIN user_profile_log ON logged_at::TIMESTAMP <= sampled_at AND NOT tombstone
        GROUP BY sampled_at, userid
    ) JOIN user_profile_log USING (log_offset)
    GROUP BY sampled_at
),
products AS (
    SELECT sampled_at, count(*) AS live, count(*) FILTER (stock_trend = 'low') AS scarce,
           count(*) FILTER (on_sale) AS discounted, favg(coalesce(if(on_sale, sale_price, NULL), price, 0)) AS mean
    FROM (
        SELECT sampled_at, max(log_offset) AS log_offset
        FROM ticks JOIN product_profile_log ON logged_at::TIMESTAMP <= sampled_at AND NOT tombstone
        GROUP BY sampled_at, productid
    ) JOIN product_profile_log USING (log_offset)
    GROUP BY sampled_at
)
SELECT sampled_at, ifnull(users.live, 0) AS live_users, ifnull(known, 0) AS valid_users,
       ifnull(users.mean, 0) AS avg_order_price, ifnull(products.live, 0) AS live_products,
       ifnull(scarce, 0) AS low_stock_products, ifnull(discounted, 0) AS products_on_sale,
       ifnull(products.mean, 0) AS avg_effective_price
FROM ticks LEFT JOIN users USING (sampled_at) LEFT JOIN products USING (sampled_at)
