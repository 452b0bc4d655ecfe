-- uses: promotion_candidates
SELECT 0::BIGINT AS userid, 'merchandising' AS agent_type, ifnull(list(productid ORDER BY rank), []) AS productids,
       concat('Top 3 products to promote right now:', string_agg(entry, '' ORDER BY rank)) AS recommendation
FROM (
    SELECT rank, productid, concat_ws(
        chr(10), '', '',
        format('{}. {} ({})', rank, ifnull(name, 'None'), productid),
        format('Reason: stock={}, stock_trend={}, demand_score={}, {}', ifnull(stock::VARCHAR, 'None'),
               ifnull(stock_trend, 'None'), ifnull(demand_score::VARCHAR, 'None'),
               ifnull('sale price $' || sale_price::VARCHAR::DECIMAL(18, 2), 'not on sale')),
        'Recommended channel: ' || channel,
        'Expected impact: prioritize live demand while inventory and pricing signals are current'
    ) AS entry
    FROM promotion_candidates
)
