-- uses: personalized_recommendations
SELECT userid, trigger_offset, trigger_sensitivity, productid, basis
FROM (
    SELECT userid, min(log_offset) AS trigger_offset, arg_min(price_sensitivity, log_offset) AS trigger_sensitivity
    FROM user_profile_log
    WHERE NOT tombstone AND price_sensitivity <> 'unknown'
    GROUP BY userid
)
LEFT JOIN personalized_recommendations USING (userid)
