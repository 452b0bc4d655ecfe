-- uses: qualified_candidates
SELECT category, price_sensitivity, productid, eff_price, demand_score FROM qualified_candidates WHERE demand_rank = 1
