-- uses: enriched_products
SELECT productid, name, category, price_tier, avg_rating, format(
    '{}: {}. Category: {}. Price tier: {}. {} Attributes: {}.', name, description, category, price_tier,
    if(on_sale AND sale_price <> 0,
       'On sale at $' || sale_price::VARCHAR::DECIMAL(18, 2) || ' (from $' || price::VARCHAR::DECIMAL(18, 2) || ').',
       'Priced at $' || price::VARCHAR::DECIMAL(18, 2) || '.'),
    ifnull(array_to_string(attributes, ', '), '')
) AS document
FROM enriched_products
