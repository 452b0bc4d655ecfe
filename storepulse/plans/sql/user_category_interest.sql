-- uses: windowed_clicks
SELECT userid, window_end, category, count(*) AS active_interest_events
FROM windowed_clicks
WHERE category IS NOT NULL
GROUP BY ALL
