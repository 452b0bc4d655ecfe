-- uses: current_users
SELECT userid, ifnull(nullif(active_interest_category, ''), 'unknown') AS category,
       lower(price_sensitivity) AS price_sensitivity,
       concat_ws(
           ' ',
           CASE WHEN avg_order_price >= 130 THEN 'premium' WHEN avg_order_price >= 80 THEN 'mid-range' ELSE 'budget' END,
           CASE sign(ifnull(recent_cart_adds, 0) - ifnull(recent_searches, 0))
               WHEN 1 THEN 'versatile everyday' WHEN -1 THEN 'trendy popular' ELSE 'comfortable classic' END,
           category,
           'shoe'
       ) AS query
FROM current_users
WHERE current_users.price_sensitivity <> 'unknown'
