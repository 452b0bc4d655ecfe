-- uses: user_intent_totals, user_pageviews, ranked_category_interest
SELECT userid, window_end, ifnull(recent_page_views, 0) AS recent_page_views, recent_searches, recent_cart_adds,
       ifnull(category, 'unknown') AS active_interest_category,
       ifnull(active_interest_events, 0) AS active_interest_events
FROM user_intent_totals
LEFT JOIN user_pageviews USING (userid, window_end)
LEFT JOIN (FROM ranked_category_interest WHERE category_rank = 1) USING (userid, window_end)
