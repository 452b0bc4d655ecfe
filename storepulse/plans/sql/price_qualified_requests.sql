-- uses: price_qualified
WITH requests AS (
    SELECT DISTINCT call_id, lower(price_sensitivity) AS price_sensitivity, ifnull(category, '') AS wanted,
           if(regexp_full_match(avg_order_price, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
              trim(avg_order_price), '0')::DECIMAL(34, 18) AS spend
    FROM tool_calls
    WHERE tool = 'qualified_catalog'
),
gaps AS (
    SELECT *, abs(eff_price::DECIMAL(18, 2) - spend) AS gap
    FROM requests JOIN price_qualified USING (price_sensitivity)
    WHERE wanted IN ('', category)
)
SELECT call_id,
       (row_number() OVER (PARTITION BY call_id ORDER BY gap, ifnull(demand_score, 0) DESC, productid))::INT AS rank,
       productid, eff_price, gap::VARCHAR::DOUBLE AS price_gap, count(*) OVER (PARTITION BY call_id) AS qualified_total
FROM gaps
QUALIFY rank <= 5
