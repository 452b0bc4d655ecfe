-- uses: current_users
SELECT ifnull(active_interest_category, 'unknown') AS active_interest_category, count(*) AS users
FROM current_users
GROUP BY 1
