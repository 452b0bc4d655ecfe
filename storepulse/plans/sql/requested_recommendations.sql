-- uses: lookup_users, user_search_queries, personalized_recommendations
SELECT call_id, userid,
       CASE WHEN NOT found THEN 'no_profile' WHEN query IS NULL THEN 'not_eligible'
            WHEN productid IS NULL THEN 'no_product' ELSE 'published' END AS status,
       productid, basis
FROM lookup_users
LEFT JOIN user_search_queries USING (userid)
LEFT JOIN personalized_recommendations USING (userid)
