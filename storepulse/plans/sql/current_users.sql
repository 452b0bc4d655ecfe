SELECT * EXCLUDE (log_offset, logged_at, tombstone)
FROM user_profile_log
WHERE NOT tombstone
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY log_offset DESC) = 1
