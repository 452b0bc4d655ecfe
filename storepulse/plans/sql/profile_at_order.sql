-- uses: user_intent
SELECT log_offset, userid, window_end, ifnull(recent_page_views, 0) AS recent_page_views,
       ifnull(recent_searches, 0) AS recent_searches, ifnull(recent_cart_adds, 0) AS recent_cart_adds,
       ifnull(active_interest_category, 'unknown') AS active_interest_category, prior_orders,
       CASE WHEN prior_orders = 0 THEN 'unknown' WHEN spent < 80 * priced THEN 'high'
            WHEN spent < 120 * priced THEN 'medium' ELSE 'low' END AS prior_sensitivity
FROM (
    SELECT *, epoch_ms(floor(ts / 60000)::BIGINT * 60000) AS window_end, count(*) OVER earlier AS prior_orders,
           count(price) OVER earlier AS priced, sum(price::VARCHAR::DECIMAL(38, 18)) OVER earlier AS spent
    FROM cart_updates
    WINDOW earlier AS (PARTITION BY userid ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
LEFT JOIN user_intent USING (userid, window_end)
WHERE userid IS NOT NULL AND ts IS NOT NULL
