-- uses: price_qualified
SELECT price_sensitivity, productid,
       row_number() OVER (PARTITION BY price_sensitivity ORDER BY gap, ifnull(demand_score, 0) DESC, productid) AS rank,
       name, category, eff_price, gap::DOUBLE AS price_gap, stock, demand_score
FROM (
    SELECT *, abs(eff_price::DECIMAL(18, 2) - spend) AS gap
    FROM price_qualified
    JOIN (VALUES ('high', 70), ('medium', 105), ('low', 150)) typical(price_sensitivity, spend) USING (price_sensitivity)
)
