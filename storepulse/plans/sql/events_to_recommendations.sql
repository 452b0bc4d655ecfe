-- uses: fresh_user_log AS user_profile_log, fresh_product_log AS product_profile_log, user_search_queries, personalized_recommendations
SELECT userid, shopper.category, price_sensitivity, pick.* EXCLUDE (userid), avg_rating
FROM personalized_recommendations pick
JOIN user_search_queries shopper USING (userid)
JOIN product_profile_log USING (productid)
