-- uses: user_search_queries, query_cosines, qualified_candidates
SELECT category, price_sensitivity, query, productid, round(cosine, 3) AS similarity_score, eff_price, demand_score
FROM (SELECT DISTINCT category, price_sensitivity, query FROM user_search_queries)
JOIN (
    FROM query_cosines
    QUALIFY row_number() OVER (PARTITION BY query, category ORDER BY round(cosine, 9) DESC, productid) <= 5
) USING (query, category)
JOIN qualified_candidates USING (category, price_sensitivity, productid)
