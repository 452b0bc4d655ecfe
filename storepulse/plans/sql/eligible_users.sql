-- uses: current_users
SELECT * FROM current_users WHERE price_sensitivity <> 'unknown'
