-- uses: latest_record_per_key
WITH expected AS (
    SELECT unnest(['clickstream', 'cart-updates', 'inventory', 'product-metadata', 'live-user-profile',
                   'live-product-profile', 'recommendations']) AS topic
),
required(topic, fields) AS (
    VALUES ('live-user-profile', ['userid', 'recent_searches', 'recent_cart_adds', 'active_interest_category',
                                  'intent_window_minutes', 'price_sensitivity', 'total_orders']),
           ('live-product-profile', ['productid', 'category', 'stock_trend', 'demand_score', 'avg_rating'])
),
ends AS (SELECT topic, max(log_offset) + 1 AS end_offset FROM topic_log GROUP BY topic, log_partition),
records AS (FROM required LEFT JOIN latest_record_per_key USING (topic)),
checks AS (
    SELECT 'offsets' AS check_name, topic, ifnull(sum(end_offset), 0)::BIGINT AS observed
    FROM expected LEFT JOIN ends USING (topic) GROUP BY topic
    UNION ALL
    SELECT 'profiles', topic, count(record_key) FROM records GROUP BY topic
    UNION ALL
    SELECT 'shape', topic, count(*) FILTER (list_has_all(json_keys(msg_value), fields)) FROM records GROUP BY topic
)
SELECT *, observed > 0 OR topic = 'recommendations' AS passed FROM checks
