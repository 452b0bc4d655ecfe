-- uses: latest_metadata
WITH views AS (SELECT DISTINCT userid, session_id, productid FROM clickstream WHERE event_type = 'product_view'),
shared AS (
    SELECT one.productid, other.productid AS other_productid, count(*) AS sessions
    FROM views one JOIN views other USING (userid, session_id)
    WHERE one.productid <> other.productid
    GROUP BY ALL
)
SELECT productid, (row_number() OVER (PARTITION BY productid ORDER BY sessions DESC, other_productid))::INT AS rank,
       other_productid, sessions, ifnull(list_contains(similar_products, other_productid), false) AS listed
FROM shared LEFT JOIN latest_metadata USING (productid)
QUALIFY rank <= 5
