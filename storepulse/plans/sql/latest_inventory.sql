SELECT *
FROM inventory
WHERE productid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY productid ORDER BY log_offset DESC) = 1
