WITH clicks AS (
    SELECT *, event_type = 'add_to_cart' AND EXISTS (
        FROM cart_updates cart
        WHERE action = 'purchase' AND cart.userid = click.userid AND cart.productid = click.productid
          AND cart.ts - click.ts BETWEEN 0 AND 900000
    ) AS bought
    FROM clickstream click
    WHERE userid IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT userid, session_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (event_type = 'search') AS searches,
       count(*) FILTER (event_type = 'product_view') AS page_views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(DISTINCT productid) FILTER (bought) AS products_bought,
       CASE WHEN products_bought > 0 THEN 'purchase' WHEN cart_adds > 0 THEN 'cart' WHEN page_views > 0 THEN 'view'
            WHEN searches > 0 THEN 'search' ELSE 'other' END AS stage
FROM clicks
GROUP BY userid, session_id
