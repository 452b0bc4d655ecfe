-- Every product version with its channel, and a list that sorts the most urgent first.
SELECT * REPLACE (ifnull(on_sale, false) AS on_sale),
       [if(stock_trend = 'low', 0, 1), if(stock > 20, 1, 0), -ifnull(demand_score, 0)::VARCHAR::DECIMAL(18, 4),
        if(on_sale, 0, 1), -ifnull(avg_rating, 0)] AS urgency,
       CASE WHEN on_sale THEN 'email' WHEN stock_trend = 'low' THEN 'push_notification' ELSE 'homepage_banner' END
           AS channel
FROM product_profile_log
WHERE NOT tombstone
