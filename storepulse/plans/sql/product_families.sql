-- uses: latest_metadata, product_links
WITH RECURSIVE both_ways AS (FROM product_links UNION SELECT target, source FROM product_links),
reached(origin, productid) AS (
    SELECT productid, productid FROM latest_metadata WHERE productid <> ''
    UNION
    SELECT origin, target FROM reached JOIN both_ways ON source = productid WHERE target > origin
)
SELECT productid, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY productid
