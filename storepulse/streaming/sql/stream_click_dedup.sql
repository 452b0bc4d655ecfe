SELECT * EXCLUDE (logged_at)
FROM clickstream
QUALIFY event_id IS NULL OR log_offset = min(log_offset) OVER (PARTITION BY event_id)
