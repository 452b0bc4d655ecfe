-- uses: current_users
SELECT ifnull(price_sensitivity, 'unknown') AS price_sensitivity, count(*) AS users FROM current_users GROUP BY 1
