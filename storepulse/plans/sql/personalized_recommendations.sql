-- uses: user_search_queries, candidate_overlap, fallback_picks
WITH contenders AS (
    FROM user_search_queries JOIN candidate_overlap USING (category, price_sensitivity, query)
    QUALIFY round(max(similarity_score) OVER (PARTITION BY userid) - similarity_score, 3) <= 0.05
),
matches AS (
    SELECT userid, productid, 'match' AS basis, similarity_score, eff_price, demand_score
    FROM contenders
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY demand_score DESC, similarity_score DESC, productid) = 1
)
FROM matches
UNION ALL
SELECT userid, productid, 'fallback', NULL, eff_price, demand_score
FROM user_search_queries JOIN fallback_picks USING (category, price_sensitivity) ANTI JOIN matches USING (userid)
