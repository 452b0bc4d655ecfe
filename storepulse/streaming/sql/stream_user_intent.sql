-- uses: user_intent
SELECT *
FROM user_intent
WHERE epoch_ms(window_end) <= (SELECT max(ts) - 5000 FROM clickstream WHERE userid IS NOT NULL)
