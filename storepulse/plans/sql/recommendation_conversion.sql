-- uses: recommendation_format_check
WITH advice AS (
    SELECT ifnull(named.agent_type, 'unknown') AS agent_type, userid, productid, epoch_us(logged_at) AS sent
    FROM recommendation_format_check named JOIN recommendations USING (log_offset)
    WHERE userid IS NOT NULL AND productid IS NOT NULL
),
outcomes AS (
    SELECT agent_type,
           EXISTS (FROM clickstream c
                   WHERE event_type = 'product_view' AND c.userid = advice.userid AND c.productid = advice.productid
                     AND ts * 1000 - sent BETWEEN 1 AND 86400000000) AS was_viewed,
           EXISTS (FROM cart_updates c
                   WHERE action = 'purchase' AND c.userid = advice.userid AND c.productid = advice.productid
                     AND ts * 1000 - sent BETWEEN 1 AND 86400000000) AS was_bought
    FROM advice
)
SELECT agent_type, count(*) AS recommended, count(*) FILTER (was_viewed) AS viewed,
       count(*) FILTER (was_bought) AS purchased, purchased / recommended AS purchase_rate
FROM outcomes
GROUP BY agent_type
