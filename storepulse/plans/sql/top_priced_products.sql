-- uses: product_gauges
SELECT *, (row_number() OVER (ORDER BY effective_price DESC, productid))::INT AS rank
FROM product_gauges
QUALIFY rank <= 10
