-- uses: user_search_queries, qualified_candidates
SELECT category, price_sensitivity, users, count(productid) AS products, sum(greatest(stock, 0))::BIGINT AS units,
       min(eff_price) AS lowest_price, arg_min(productid, demand_rank) AS top_productid
FROM (SELECT category, price_sensitivity, count(*) AS users FROM user_search_queries GROUP BY ALL)
LEFT JOIN qualified_candidates USING (category, price_sensitivity)
GROUP BY ALL
