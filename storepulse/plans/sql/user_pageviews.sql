-- uses: windowed_clicks
SELECT userid, window_end, count(*) AS recent_page_views
FROM windowed_clicks
WHERE event_type = 'product_view'
GROUP BY ALL
