-- uses: merged_user_log AS user_profile_log, merged_product_log AS product_profile_log, personalized_recommendations
SELECT profile.userid,
       CASE WHEN profile.outcome = 'kept' THEN 'history_only' WHEN price_sensitivity = 'unknown' THEN 'waiting'
            WHEN productid IS NULL THEN 'no_product' ELSE 'published' END AS outcome,
       productid, basis, (productid IS NOT NULL)::BIGINT AS events
FROM user_profile_log profile
LEFT JOIN personalized_recommendations pick ON pick.userid = profile.userid AND profile.outcome <> 'kept'
