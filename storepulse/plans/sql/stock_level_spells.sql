WITH levels AS (
    SELECT *, CASE WHEN stock < 20 THEN 'low' WHEN stock < 50 THEN 'medium' ELSE 'high' END AS stock_trend
    FROM inventory
    WHERE productid IS NOT NULL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY productid ORDER BY log_offset)
            - row_number() OVER (PARTITION BY productid, stock_trend ORDER BY log_offset) AS island
    FROM levels
),
spells AS (
    SELECT productid, min(log_offset) AS start_offset, stock_trend,
           arg_min(logged_at, log_offset)::TIMESTAMP AS valid_from, count(*) AS versions, min(stock) AS min_stock
    FROM islands
    GROUP BY productid, stock_trend, island
)
SELECT productid, start_offset, stock_trend, valid_from,
       lead(valid_from) OVER (PARTITION BY productid ORDER BY start_offset) AS valid_to, versions, min_stock
FROM spells
