-- uses: product_urgency
SELECT productid, row_number() OVER (ORDER BY urgency, productid) AS rank, name, stock, stock_trend, demand_score,
       on_sale, avg_rating, channel
FROM (FROM product_urgency QUALIFY log_offset = max(log_offset) OVER (PARTITION BY productid))
