-- uses: product_urgency
WITH ticks AS (
    SELECT DISTINCT make_timestamp((epoch_us(logged_at) + 299999999) // 300000000 * 300000000) AS refreshed_at
    FROM product_urgency
),
snapshots AS (
    FROM ticks JOIN product_urgency ON logged_at::TIMESTAMP <= refreshed_at
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY refreshed_at, productid)
)
SELECT refreshed_at, (row_number() OVER (PARTITION BY refreshed_at ORDER BY urgency, productid))::INT AS rank,
       productid, channel
FROM snapshots
QUALIFY rank <= 3
