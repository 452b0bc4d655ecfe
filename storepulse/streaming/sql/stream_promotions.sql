-- uses: promotion_candidates
SELECT rank, productid, name, stock, demand_score, channel FROM promotion_candidates
