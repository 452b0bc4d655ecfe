SELECT *, count(*) OVER entity_rows - 1 AS rows_removed
FROM (
    SELECT 'user' AS entity, userid::VARCHAR AS entity_id, log_offset, logged_at::TIMESTAMP AS logged_at, tombstone,
           updated_at
    FROM user_profile_log
    UNION ALL
    SELECT 'product', productid, log_offset, logged_at::TIMESTAMP, tombstone, updated_at FROM product_profile_log
)
WINDOW entity_rows AS (PARTITION BY entity, entity_id)
QUALIFY log_offset = max(log_offset) OVER entity_rows
