-- uses: latest_metadata, latest_inventory, product_links
WITH RECURSIVE stocks AS (
    SELECT productid, stock FROM latest_metadata LEFT JOIN latest_inventory USING (productid) WHERE productid <> ''
),
walks(origin, path, stock) AS (
    SELECT productid, [productid], stock FROM stocks WHERE stock = 0
    UNION ALL
    SELECT origin, list_append(path, target), stocks.stock
    FROM walks JOIN product_links ON source = path[-1] JOIN stocks ON productid = target
    WHERE ifnull(walks.stock, 0) <= 0 AND NOT list_contains(path, target)
)
SELECT productid, path[-1] AS substitute_id, (len(path) - 1)::INT AS hops, walks.stock AS substitute_stock
FROM stocks LEFT JOIN walks ON origin = productid AND walks.stock > 0
WHERE stocks.stock = 0
QUALIFY row_number() OVER (PARTITION BY productid ORDER BY hops, substitute_id) = 1
