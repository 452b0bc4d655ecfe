-- uses: product_catalog
SELECT *
FROM (
    SELECT 'high' AS price_sensitivity, * FROM product_catalog WHERE eff_price <= 90
    UNION ALL SELECT 'medium', * FROM product_catalog WHERE eff_price BETWEEN 80 AND 120
    UNION ALL SELECT 'low', * FROM product_catalog
)
WHERE stock IS DISTINCT FROM 0
