-- uses: personalized_recommendations, product_catalog
-- The two explanatory lines are free text and are not restated.
SELECT userid, productid,
       regexp_replace(format('Product: {} ({})', ifnull(name, 'unknown'), productid), '[\r\n]', ' ', 'g')
           AS product_line,
       concat('Price: $', price::VARCHAR::DECIMAL(18, 2),
              if(on_sale, ' (sale $' || sale_price::VARCHAR::DECIMAL(18, 2) || ')', '')) AS price_line,
       regexp_replace(
           format('Stock: {} units, {} trend', ifnull(stock::VARCHAR, 'unknown'), ifnull(stock_trend, 'unknown')),
           '[\r\n]', ' ', 'g'
       ) AS stock_line
FROM personalized_recommendations JOIN product_catalog USING (productid)
