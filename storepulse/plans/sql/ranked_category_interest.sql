-- uses: user_category_interest
SELECT *, (row_number() OVER (PARTITION BY userid, window_end ORDER BY active_interest_events DESC, category))::INT
           AS category_rank
FROM user_category_interest
