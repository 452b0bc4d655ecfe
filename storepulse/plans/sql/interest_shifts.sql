-- uses: ranked_category_interest
SELECT from_category, to_category, count(*) AS shifts, count(*) FILTER (gap = INTERVAL 1 MINUTE) AS quick_shifts,
       count(DISTINCT userid) AS users
FROM (
    SELECT userid, lag(category) OVER in_time AS from_category, category AS to_category,
           window_end - lag(window_end) OVER in_time AS gap
    FROM ranked_category_interest
    WHERE category_rank = 1
    WINDOW in_time AS (PARTITION BY userid ORDER BY window_end)
)
WHERE from_category <> to_category
GROUP BY ALL
