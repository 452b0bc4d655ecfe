-- uses: price_qualified
SELECT price_sensitivity, productid, category, eff_price, stock, ifnull(demand_score, 0) AS demand_score,
       row_number() OVER (PARTITION BY category, price_sensitivity ORDER BY ifnull(demand_score, 0) DESC, productid)
           AS demand_rank
FROM price_qualified
WHERE category IS NOT NULL
