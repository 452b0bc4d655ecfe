-- uses: windowed_clicks
SELECT userid, window_end,
       count(*) FILTER (event_type = 'search') AS recent_searches,
       count(*) FILTER (event_type = 'add_to_cart') AS recent_cart_adds
FROM windowed_clicks
GROUP BY ALL
