SELECT * EXCLUDE (log_offset, logged_at, tombstone)
FROM product_profile_log
WHERE NOT tombstone
QUALIFY row_number() OVER (PARTITION BY productid ORDER BY log_offset DESC) = 1
