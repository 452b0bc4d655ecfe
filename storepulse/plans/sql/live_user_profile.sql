-- uses: user_profile_windows
SELECT *
FROM user_profile_windows
WHERE epoch_ms(window_end) <= (SELECT max(ts) - 5000 FROM clickstream WHERE userid IS NOT NULL)
QUALIFY window_end = max(window_end) OVER (PARTITION BY userid)
